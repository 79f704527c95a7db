"""Per-item rating statistics.

Ratings are reduced to one row per item *before* the catalogue is joined:
the aggregation combines map-side, so an item holding a large share of all
ratings costs one partial row per task, and the join then pairs two tables of
item grain. The result equals joining first, because ``movie_id`` is unique in
the items table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.scoring import decayed_rating, popularity_score
from reelscore.operators.common import attach_row


def with_decay(ratings: DataFrame, as_of_year: int = 2018) -> DataFrame:
    """Add ``year`` (UTC calendar year) and ``decayed`` to valid ratings."""
    return ratings.withColumn("year", F.year("ts")).withColumn(
        "decayed", decayed_rating("rating", "ts", as_of_year)
    )


def attach_titles(stats: DataFrame, items: DataFrame) -> DataFrame:
    """Keep items present in the catalogue and put their titles on.

    Ratings of ids missing from the cleaned catalogue drop out, as do
    catalogue items without statistics.
    """
    return stats.join(items.select("movie_id", "title"), "movie_id", "inner")


def item_stats(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Plain mean and count of ratings per rated item, with its title."""
    agg = ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings")
    )
    return attach_titles(agg, items).select("movie_id", "title", "avg_rating", "n_ratings")


def item_stats_decayed(ratings: DataFrame, items: DataFrame, as_of_year: int = 2018) -> DataFrame:
    """Mean, count, population stddev and CV of recency-weighted ratings per item.

    ``avg_rating`` divides the sum of decayed values by their count, not by a
    sum of weights. Ratings after ``as_of_year`` have no decayed value, so an
    item rated only later has ``n_ratings`` 0 and NULL statistics.
    ``cv = sd_rating / avg_rating`` is NULL when the mean is 0.
    """
    agg = with_decay(ratings, as_of_year).groupBy("movie_id").agg(
        F.avg("decayed").alias("avg_rating"),
        F.count("decayed").alias("n_ratings"),
        F.stddev_pop("decayed").alias("sd_rating"),
    )
    return attach_titles(agg, items).select(
        "movie_id",
        "title",
        "avg_rating",
        "n_ratings",
        "sd_rating",
        F.try_divide(F.col("sd_rating"), F.col("avg_rating")).alias("cv"),
    )


def raw_and_decayed_stats(ratings: DataFrame, as_of_year: int = 2018) -> DataFrame:
    """Plain and decayed statistics per item id in one pass over the ratings."""
    return with_decay(ratings, as_of_year).groupBy("movie_id").agg(
        F.avg("rating").alias("raw_avg"),
        F.count("rating").alias("raw_n"),
        F.avg("decayed").alias("decayed_avg"),
        F.count("decayed").alias("decayed_n"),
    )


def stats_by_anchor_year(ratings: DataFrame) -> DataFrame:
    """Decayed mean and count per item for every calendar year of the ratings as the anchor.

    Ratings are reduced to sums per item and year in one pass; each sum then
    counts in its own and every later anchor year. Columns: anchor, movie_id,
    avg_rating, n_ratings.
    """
    yearly = ratings.groupBy("movie_id", F.year("ts").alias("year")).agg(
        F.sum("rating").alias("total"), F.count("rating").alias("n")
    )
    years = yearly.agg(F.array_sort(F.collect_set("year")).alias("years"))
    spread = attach_row(yearly, years).withColumn("anchor", F.explode("years")).where("anchor >= year")
    return (
        spread.groupBy("anchor", "movie_id")
        .agg(F.sum(F.col("total") / (F.col("anchor") + 1 - F.col("year"))).alias("total"), F.sum("n").alias("n_ratings"))
        .select("anchor", "movie_id", (F.col("total") / F.col("n_ratings")).alias("avg_rating"), "n_ratings")
    )


def with_popularity(stats: DataFrame) -> DataFrame:
    """Add ``score = ln(n_ratings) * avg_rating``."""
    return stats.withColumn("score", popularity_score("n_ratings", "avg_rating"))


def filter_support(stats: DataFrame, above: int | None = 10, below: int | None = None) -> DataFrame:
    """Items whose rating count lies strictly between ``above`` and ``below``."""
    cond = F.lit(True)
    if above is not None:
        cond = cond & (F.col("n_ratings") > F.lit(int(above)))
    if below is not None:
        cond = cond & (F.col("n_ratings") < F.lit(int(below)))
    return stats.where(cond)
