"""Jobs that keep keyed tables current by merging batches instead of recomputing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.time import ntz_literal
from reelscore.operators import cleaning, merges
from reelscore.plans import inputs
from reelscore.session import job_path
from reelscore.sources.keyed import merge_all, merge_batch, read_keyed
from reelscore.sources.tables import read_raw
from reelscore.streaming.running import each_batch
from reelscore.streaming.sources import read_stream


def split_batches(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split rows into ``n_batches`` disjoint batches by a hash of the whole row."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(int(n_batches)))
    return [df.where(bucket == F.lit(i)) for i in range(int(n_batches))]


def upsert_latest_ratings(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Merge the valid ratings, in batches, into a table of each user's latest rating per movie.

    Merging the same input again changes nothing.
    """
    path = job_path(spark, folder, "upsert_latest_ratings")
    batches = split_batches(inputs.valid_ratings(spark, folder), n_batches)
    return merge_all(spark, path, batches, merges.latest_ratings)


def upsert_counter_snapshots(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Merge engagement counter readings, in batches, into a table of each movie's newest reading."""
    path = job_path(spark, folder, "upsert_counter_snapshots")
    batches = split_batches(read_raw(spark, folder, "movie_counters"), n_batches)
    return merge_all(spark, path, batches, merges.newest_readings)


def incremental_item_stats(
    spark: SparkSession,
    folder: str,
    cutoff: str | _dt.datetime = "2017-01-01 00:00:00",
    as_of_year: int = 2018,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Decayed item statistics, kept current by merging only ratings not merged yet.

    The table holds mergeable moments per item (counts, mean, sum of squared
    deviations). A checkpoint remembers which rating files it has: a run reads
    new files only, and none if there are none. Of each group of files, ratings
    before ``cutoff`` are merged first and the later ones after them. A written
    rating file must not change, or its ratings count twice.
    """
    base = job_path(spark, folder, "incremental_item_stats", str(as_of_year))
    table, reduce = f"{base}/table", merges.combine_moments
    later = F.col("ts") >= ntz_literal(cutoff)

    def merge(batch: DataFrame, number: int) -> None:
        moments = merges.decayed_moments(batch.withColumn("later", later), as_of_year, ("later",)).persist()
        for i in (0, 1):
            part = moments.where(F.col("later") == F.lit(bool(i))).drop("later")
            merge_batch(spark, table, part, reduce, 2 * number + i)
        moments.unpersist()

    ratings = cleaning.clean_ratings(read_stream(spark, folder, "ratings", max_files_per_trigger))
    each_batch(ratings, f"{base}/_checkpoint", merge, "append")
    schema = "movie_id long, n_valid long, n long, mean double, m2 double"
    return merges.stats_from_moments(read_keyed(spark, table, schema, reduce), inputs.catalogue(spark, folder))
