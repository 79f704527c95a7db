"""Genre membership, genre allocation and the genre-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscore.operators import categories as cat_ops
from reelscore.operators import items as item_ops
from reelscore.operators.distributions import count_below
from reelscore.plans import inputs
from reelscore.schemas import STANDARD_GENRES
from reelscore.session import job_path
from reelscore.sources.files import is_written, read_partition, write_by_category


def _members(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    stats = inputs.decayed_item_stats(spark, folder, as_of_year)
    return cat_ops.category_members(stats, inputs.catalogue(spark, folder))


def category_members(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    """One row per rated item and standard genre it lists, with its decayed statistics."""
    return _members(spark, folder, as_of_year)


def category_member_ids(spark: SparkSession, folder: str, category: str = "Children") -> DataFrame:
    """Ids of all catalogue items listing ``category`` exactly, rated or not."""
    return cat_ops.items_in_category(inputs.catalogue(spark, folder), category).select("movie_id")


def category_allocation(
    spark: SparkSession, folder: str, n_categories: int = 18, as_of_year: int = 2018
) -> DataFrame:
    """Genre shares: mean decayed rating of its items divided by the number of genres."""
    return cat_ops.allocate_categories(_members(spark, folder, as_of_year), n_categories)


def category_allocation_normalised(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    """Genre shares in proportion to their mean decayed rating, summing to 100."""
    return cat_ops.allocate_categories(_members(spark, folder, as_of_year), normalise=True)


def category_totals(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    """Rated items and total decayed rating count per standard genre."""
    return cat_ops.category_totals(_members(spark, folder, as_of_year))


def category_mean_vs_items(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    """Where each genre's mean decayed rating falls among all items' decayed means."""
    stats = inputs.decayed_item_stats(spark, folder, as_of_year)
    members = cat_ops.category_members(stats, inputs.catalogue(spark, folder))
    per_genre = cat_ops.category_scores(members).where(F.col("mean_rating").isNotNull())
    placed = count_below(stats.select("avg_rating"), "avg_rating", per_genre, "mean_rating")
    return placed.select("category", "mean_rating", "pct_below", "z_score")


def write_category_members(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    """Save genre membership partitioned by genre (one folder each) and read it back."""
    path = job_path(spark, folder, "write_category_members", str(as_of_year))
    write_by_category(_members(spark, folder, as_of_year), path)
    return spark.read.parquet(path).select(
        "movie_id", "title", "category", "avg_rating", "n_ratings", "sd_rating", "cv"
    )


def read_category_slice(spark: SparkSession, folder: str, category: str = "Drama", as_of_year: int = 2018) -> DataFrame:
    """The members of one genre, read from the genre-partitioned table.

    That is the table of :func:`write_category_members`, written first if there is
    none. The read filters on the partition column, so only that genre's folder is
    scanned.
    """
    if category not in STANDARD_GENRES:
        raise ValueError(f"not a standard genre: {category!r}")
    path = job_path(spark, folder, "write_category_members", str(as_of_year))
    if not is_written(spark, path):
        write_category_members(spark, folder, as_of_year)
    return read_partition(spark, path, "category", category).select(
        "movie_id", "title", "category", "avg_rating", "n_ratings", "sd_rating", "cv"
    )


def genre_rank_shift(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    """How far each standard genre moves in the ranking when ratings are weighted by recency.

    Per genre, ``raw_mean`` is the unweighted mean of its rated members'
    plain mean ratings and ``decayed_mean`` the same over their decayed
    means (items rated only after the anchor year have none). Genres with
    both means are ranked by each, largest first, ties by name; ``shift`` is
    ``rank_raw - rank_decayed`` (positive: the genre rises under recency).
    Plain and decayed item means come from one pass over the ratings; the
    ranking windows see one row per genre.
    """
    both = item_ops.attach_titles(
        item_ops.raw_and_decayed_stats(inputs.valid_ratings(spark, folder), as_of_year),
        inputs.catalogue(spark, folder),
    )
    labels = inputs.catalogue(spark, folder).select(
        "movie_id", F.explode(cat_ops.listed_genres()).alias("category")
    )
    per_genre = (
        labels.join(both, "movie_id", "inner")
        .groupBy("category")
        .agg(F.avg("raw_avg").alias("raw_mean"), F.avg("decayed_avg").alias("decayed_mean"))
        .where(F.col("raw_mean").isNotNull() & F.col("decayed_mean").isNotNull())
    )
    rank_raw = F.row_number().over(Window.orderBy(F.desc(F.round("raw_mean", 9)), F.asc("category")))
    rank_dec = F.row_number().over(Window.orderBy(F.desc(F.round("decayed_mean", 9)), F.asc("category")))
    ranked = per_genre.withColumn("rank_raw", rank_raw).withColumn("rank_decayed", rank_dec)
    return ranked.select(
        "category",
        "raw_mean",
        "decayed_mean",
        "rank_raw",
        "rank_decayed",
        (F.col("rank_raw") - F.col("rank_decayed")).alias("shift"),
    ).orderBy("rank_decayed")


def genre_allocation_by_decade(
    spark: SparkSession, folder: str, n_categories: int = 18, as_of_year: int = 2018
) -> DataFrame:
    """The genre allocation within each release decade: how tastes differ by film age.

    Items without a release year are in no decade.
    """
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade")
    released = inputs.catalogue(spark, folder).where("release_year IS NOT NULL").select("movie_id", decade)
    scores = cat_ops.category_scores(_members(spark, folder, as_of_year).join(released, "movie_id"), "decade")
    return scores.select(
        "decade",
        "category",
        "mean_rating",
        "n_items",
        (F.col("mean_rating") / F.lit(float(n_categories)) * 100.0).alias("allocation"),
    ).orderBy("decade", F.desc_nulls_last("allocation"), "category")
