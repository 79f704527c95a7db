"""The tables behind the distribution charts, and their approximate forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.time import month_start
from reelscore.operators import distributions as dist
from reelscore.operators.common import attach_row
from reelscore.operators import items as item_ops
from reelscore.operators import tags as tag_ops
from reelscore.plans import inputs

COUNT_EDGES = (0, 10, 100, 1000, 5000, 10000, 50000)
STAR_EDGES = (0, 1, 2, 3, 4, 5)
SCORE_EDGES = (0, 5, 10, 15, 20, 30, 40, 60)


def hist_rating_counts(spark: SparkSession, folder: str, edges: Sequence[float] = COUNT_EDGES) -> DataFrame:
    """Items per rating-count bin."""
    return dist.left_open_histogram(inputs.raw_item_stats(spark, folder), "n_ratings", edges, "n_items")


def hist_avg_ratings(
    spark: SparkSession, folder: str, above: int = 10, edges: Sequence[float] = STAR_EDGES
) -> DataFrame:
    """Well-supported items (more than ``above`` ratings) per mean-rating bin."""
    stats = item_ops.filter_support(inputs.raw_item_stats(spark, folder), above)
    return dist.left_open_histogram(stats, "avg_rating", edges, "n_items")


def hist_ratings(spark: SparkSession, folder: str, edges: Sequence[float] = STAR_EDGES) -> DataFrame:
    """Individual valid ratings per star bin."""
    return dist.left_open_histogram(inputs.valid_ratings(spark, folder), "rating", edges, "n_ratings")


def hist_popularity_scores(
    spark: SparkSession, folder: str, edges: Sequence[float] = SCORE_EDGES, min_relevance: float = 0.5
) -> DataFrame:
    """Relevant tag-item pairs per plain popularity-score bin."""
    pairs = tag_ops.pair_scores(inputs.labelled_relevance(spark, folder), inputs.raw_item_stats(spark, folder), min_relevance)
    return dist.left_open_histogram(pairs, "score", edges, "n_pairs")


def mean_rating_by_count_bin(spark: SparkSession, folder: str, edges: Sequence[float] = COUNT_EDGES) -> DataFrame:
    """Mean item rating within each rating-count bin."""
    return dist.left_open_histogram(
        inputs.raw_item_stats(spark, folder),
        "n_ratings",
        edges,
        "n_items",
        extra={"mean_avg_rating": F.avg("avg_rating")},
    )


def hist_equal_width(spark: SparkSession, folder: str, n_bins: int = 5) -> DataFrame:
    """Equal-width histogram of items' rating counts between their minimum and maximum."""
    return dist.equal_width_histogram(inputs.raw_item_stats(spark, folder), "n_ratings", n_bins)


def rating_density(spark: SparkSession, folder: str, points: int = 200, bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density of items' mean ratings on an even grid."""
    return dist.gaussian_kde(inputs.raw_item_stats(spark, folder), "avg_rating", points, bandwidth)


def rating_count_densities(spark: SparkSession, folder: str, points: int = 200, low_below: int = 20) -> DataFrame:
    """Density curves of items' log rating counts and of the flag for fewer than ``low_below`` ratings.

    Each series has its own grid and bandwidth; one whose values are all equal has no rows.
    """
    counts = inputs.raw_item_stats(spark, folder).select(
        F.ln("n_ratings").alias("log_count"), (F.col("n_ratings") < low_below).cast("double").alias("low_count")
    )
    log_count, low_count = [
        dist.gaussian_kde(counts, name, points).select(F.lit(name).alias("series"), "point", "x", "density")
        for name in counts.columns
    ]
    return log_count.unionByName(low_count)


def rating_count_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outliers of items' rating counts."""
    return dist.box_stats(inputs.raw_item_stats(spark, folder), "n_ratings")


def rating_vs_count(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating against rating count per item, by count then id."""
    return inputs.raw_item_stats(spark, folder).select("movie_id", "avg_rating", "n_ratings").orderBy(
        "n_ratings", "movie_id"
    )


def approx_rating_count_quartiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of items' rating counts from a mergeable sketch."""
    return dist.approx_quantiles(inputs.raw_item_stats(spark, folder), "n_ratings", (0.25, 0.5, 0.75), accuracy)


def approx_avg_rating_deciles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of items' mean ratings from a mergeable sketch."""
    ps = [round(0.1 * i, 1) for i in range(1, 10)]
    return dist.approx_quantiles(inputs.raw_item_stats(spark, folder), "avg_rating", ps, accuracy)


def approx_distinct_raters(spark: SparkSession, folder: str, rsd: float | None = None) -> DataFrame:
    """Distinct users per movie.

    By default the count is exact: Spark deduplicates (movie, user) pairs in a
    first aggregation (a movie holding a large share of ratings is spread by
    user there) and counts per movie in a second, with no per-movie buffer.
    A sketch keeps kilobytes of registers for every group, which costs more
    than it saves when there are very many movies with few raters each. Give
    ``rsd`` to use HyperLogLog++ with that relative error instead.
    """
    ratings = inputs.valid_ratings(spark, folder)
    if rsd is None:
        count = F.count_distinct("user_id")
    else:
        count = F.approx_count_distinct("user_id", rsd)
    return ratings.groupBy("movie_id").agg(count.alias("approx_users"))


def approx_monthly_active_users(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct raters per calendar month (HyperLogLog++).

    Few groups with very many users each: a mergeable sketch per month keeps
    memory fixed where an exact count would shuffle every (month, user) pair.
    """
    return (
        inputs.valid_ratings(spark, folder)
        .groupBy(month_start("ts").alias("period"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
        .orderBy("period")
    )


def approx_heavy_movies(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Movies drawing at least ``share`` of all valid ratings, with their counts.

    Counting per movie combines map-side, so even a movie with a third of all
    ratings costs one partial row per task; the total is summed from the
    per-movie counts, in the same plan.
    The counts are exact, which is within any error allowance.
    """
    counts = inputs.valid_ratings(spark, folder).groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count").alias("n_total"))
    heavy = attach_row(counts, total).where(F.col("est_count") >= F.lit(float(share)) * F.col("n_total"))
    return heavy.select("movie_id", "est_count").orderBy(F.desc("est_count"), "movie_id")
