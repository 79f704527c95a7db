"""Streaming jobs.

Each job runs until the files present at start are consumed
(``availableNow``) and returns the table it maintains. Rerunning a job with
the same checkpoint picks up only files it has not seen, so a stop at any
point followed by a restart neither loses nor repeats rows.

Running aggregates are kept in Spark's state store. Per-item results use
update output mode: each micro-batch emits only the items whose totals
changed, and ``foreachBatch`` adds them to a keyed table under the batch's
number, so a batch that is retried after a failure counts once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.time import month_start
from reelscore.operators import cleaning
from reelscore.operators import hotness as hot_ops
from reelscore.plans import inputs
from reelscore.schemas import DEFAULT_AS_OF
from reelscore.session import job_path
from reelscore.sources.files import read_parquet
from reelscore.sources.keyed import merge_batch, newest_by_key, read_keyed
from reelscore.streaming.running import each_batch, run_available
from reelscore.streaming.sources import read_stream


def _locations(spark: SparkSession, folder: str, job: str) -> tuple[str, str]:
    base = job_path(spark, folder, f"stream_{job}")
    return f"{base}/table", f"{base}/_checkpoint"


def _keep_newest(df: DataFrame, places: tuple[str, str], key: str) -> DataFrame:
    """Run aggregate ``df`` and return the table of its newest row per ``key``."""
    spark, (table, checkpoint), reduce = df.sparkSession, places, newest_by_key(key)
    each_batch(df, checkpoint, lambda batch, i: merge_batch(spark, table, batch, reduce, i), "update")
    return read_keyed(spark, table, df.schema, reduce)


def stream_ingest_ratings(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Clean ratings as they arrive and append them to the ratings table.

    The file sink records committed batches in its own log, so with the
    checkpoint every valid input row is written exactly once.
    """
    table, checkpoint = _locations(spark, folder, "ratings")
    cleaned = cleaning.clean_ratings(read_stream(spark, folder, "ratings", max_files_per_trigger))
    run_available(
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    return read_parquet(spark, table)


def stream_item_stats(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Running plain mean and count of valid ratings per item, with titles.

    Ratings are aggregated by movie id in the state store; titles are joined to
    the table's rows, so unknown ids drop out exactly as in the batch statistics.
    """
    cleaned = cleaning.clean_ratings(read_stream(spark, folder, "ratings", max_files_per_trigger))
    running = cleaned.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings")
    )
    stats = _keep_newest(running, _locations(spark, folder, "item_stats"), "movie_id")
    titled = stats.join(inputs.catalogue(spark, folder), "movie_id", "inner")
    return titled.select("movie_id", "title", "avg_rating", "n_ratings")


def stream_yearly_tag_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Running count of cleaned user tags per UTC calendar year."""
    cleaned = cleaning.clean_user_tags(read_stream(spark, folder, "user_tags", max_files_per_trigger))
    running = cleaned.groupBy(F.year("ts").alias("year")).agg(F.count("tag").alias("n_tags"))
    return _keep_newest(running, _locations(spark, folder, "yearly_tag_counts"), "year").orderBy("year")


def stream_engagement_hotness(
    spark: SparkSession,
    folder: str,
    as_of: str | _dt.datetime = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Engagement hotness per movie from the newest counter reading seen so far.

    The state holds, per movie, the maximum of a struct led by the reading
    time, so a late older reading never replaces a newer one and repeats
    change nothing. The table holds these readings; hotness is computed from
    them on return, so each run may ask for another ``as_of``.
    """
    readings = read_stream(spark, folder, "movie_counters", max_files_per_trigger)
    newest = hot_ops.latest_reading(readings)
    stored = _keep_newest(newest, _locations(spark, folder, "engagement_hotness"), "movie_id")
    return hot_ops.engagement_hotness(stored, as_of).select("movie_id", "snapshot_at", "weighted_count", "weeks", "hotness")


def stream_monthly_ratings_watermarked(
    spark: SparkSession, folder: str, delay: str = "60 days", max_files_per_trigger: int | None = 1000
) -> DataFrame:
    """Monthly counts of valid ratings so far, without those that arrive too late.

    The watermark trails the latest month seen by ``delay``. Months behind it are
    final and leave the state; ratings of such a month in a later batch are
    dropped. Months still open are in the result with their count so far. Files
    must arrive roughly in time order: in files ordered by user every month is
    spread over all of them, and most ratings after the first batch are late.
    """
    cleaned = cleaning.clean_ratings(read_stream(spark, folder, "ratings", max_files_per_trigger))
    counts = (
        cleaned.withColumn("period", month_start("ts"))
        .withColumn("event_month", F.timestamp_seconds(F.unix_timestamp(F.col("period"))))
        .withWatermark("event_month", delay)
        .groupBy("event_month", "period")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .select("period", "n_ratings")
    )
    return _keep_newest(counts, _locations(spark, folder, "monthly_ratings_watermarked"), "period").orderBy("period")
