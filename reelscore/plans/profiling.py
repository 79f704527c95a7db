"""Exploration jobs: time ranges, counts per period and key, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.time import month_start
from reelscore.operators import profiling as prof
from reelscore.plans import inputs
from reelscore.sources.tables import read_raw


def earliest_rating_time(spark: SparkSession, folder: str) -> DataFrame:
    """The time of the earliest valid rating."""
    return prof.earliest_timestamp(inputs.valid_ratings(spark, folder))


def yearly_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned user tags per calendar year (tags, not ratings; see ``yearly_rating_counts`` for those)."""
    return prof.yearly_counts(inputs.user_tags(spark, folder), "tag", "n_tags")


def yearly_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings per calendar year."""
    return prof.yearly_counts(inputs.valid_ratings(spark, folder), "rating", "n_ratings")


def ratings_over_time(spark: SparkSession, folder: str, unit: str = "month") -> DataFrame:
    """Count and mean of valid ratings per calendar period (all ratings, no sample)."""
    return prof.per_period(inputs.valid_ratings(spark, folder), unit)


def ratings_sample(
    spark: SparkSession, folder: str, fraction: float = 0.5, limit: int = 10000, seed: int = 42
) -> DataFrame:
    """A seeded random ``fraction`` of the valid ratings, capped at ``limit`` rows."""
    sample = prof.sample_rows(inputs.valid_ratings(spark, folder), fraction, limit, seed)
    return prof.with_epoch_ms(sample)


def first_ratings_by_time(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The earliest ``n`` valid ratings in time order, with epoch milliseconds."""
    return prof.with_epoch_ms(prof.first_by_time(inputs.valid_ratings(spark, folder), n))


def movie_rating_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings per movie id (unknown ids included), most rated first."""
    return prof.key_frequency(inputs.valid_ratings(spark, folder), "movie_id", "n_ratings")


def user_rating_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings and distinct movies per user, most active first."""
    return (
        inputs.valid_ratings(spark, folder)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"))
        .orderBy(F.desc("n_ratings"), F.asc("user_id"))
    )


def title_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-case word across raw movie titles."""
    return prof.word_count(read_raw(spark, folder, "movies"), "title")


def user_tag_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Uses, distinct movies and distinct users of each cleaned tag, most used first."""
    return (
        inputs.user_tags(spark, folder)
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("n_uses"),
            F.count_distinct("movie_id").alias("n_movies"),
            F.count_distinct("user_id").alias("n_users"),
        )
        .orderBy(F.desc("n_uses"), F.asc("tag"))
    )


def user_tag_trends(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Monthly use counts of the ``top_n`` most used cleaned tags.

    Tags are ranked by total uses (ties by tag); the top list, at most
    ``top_n`` rows, is broadcast to filter the tags before the monthly count.
    One row per (tag, month) with at least one use, in tag then time order.
    """
    if top_n < 1:
        raise ValueError("top_n must be at least 1")
    tags = inputs.user_tags(spark, folder)
    top = prof.key_frequency(tags, "tag", "n_total").limit(int(top_n)).select("tag")
    monthly = tags.join(F.broadcast(top), "tag", "left_semi")
    return (
        monthly.groupBy("tag", month_start("ts").alias("period"))
        .agg(F.count(F.lit(1)).alias("n_uses"))
        .orderBy("tag", "period")
    )
