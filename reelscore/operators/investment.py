"""From curated tags to movies: whose share of the investment each movie gets.

The relevance table is by far the largest input here. It is reduced to one list
of tags per movie before anything is joined to it, so each movie's statistics
meet a single row, and every later step works on that joined table.

All functions take ``by``: columns, such as the anchor year, that split the
statistics into separate investments which are computed side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.scoring import excess_over
from reelscore.operators.items import with_popularity
from reelscore.operators.tags import relevant, without_rounding


def tags_per_item(relevance: DataFrame, min_relevance: float = 0.5) -> DataFrame:
    """(movie_id, tags): the tags with a relevance above the cut-off, repeated where their row is.

    ``tags`` is a sorted array of (tag_id, repeated), at most one entry per row
    of the movie in ``relevance``.
    """
    listed = relevant(relevance, min_relevance).groupBy("movie_id").agg(F.sort_array(F.collect_list("tag_id")).alias("ids"))
    before = lambda i: F.try_element_at("ids", F.when(i > 0, i))
    return listed.select(
        "movie_id",
        F.transform("ids", lambda tag, i: F.struct(tag.alias("tag_id"), tag.eqNullSafe(before(i)).alias("repeated"))).alias("tags"),
    )


def item_tag_pairs(stats: DataFrame, item_tags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by, movie_id, score, tag_id, repeated) of every relevant tag of a rated item."""
    scored = with_popularity(stats).select(*by, "movie_id", "score")
    return scored.join(item_tags, "movie_id").select(*by, "movie_id", "score", F.inline("tags"))


def reliable_shares(pairs: DataFrame, threshold: float = 2.5, by: Sequence[str] = ()) -> DataFrame:
    """The tags that the reliability allocation keeps, with their share of 100 and their items' total score.

    Columns: by, tag_id, allocation, total_score. Repeated pairs count in the
    reliability but once in the total. No rows when all kept tags lie exactly at
    the threshold, because no share can be told then.
    """
    counted = F.when(~F.col("repeated") & (F.col("score") > 0), F.col("score"))
    per_tag = pairs.groupBy(*by, "tag_id").agg(
        F.avg("score").alias("mean"), F.stddev_pop("score").alias("sd"), F.sum(counted).alias("total_score")
    )
    reliability = F.try_divide(F.col("mean"), without_rounding(F.col("sd"), F.col("mean")))
    kept = per_tag.withColumn("reliability", reliability).where(F.col("reliability") >= F.lit(float(threshold)))
    # One row per curated tag and investment reaches the window.
    share = F.try_divide(F.col("excess"), F.sum("excess").over(Window.partitionBy(*by, F.lit(0)))) * F.lit(100.0)
    shares = kept.withColumn("excess", excess_over("reliability", threshold)).withColumn("allocation", share)
    return shares.where(F.col("allocation").isNotNull()).select(*by, "tag_id", "allocation", "total_score")


def divide_over_items(pairs: DataFrame, shares: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Divide each tag's share over its items in proportion to their scores.

    Columns: by, movie_id, score, n_tags, allocation. Items without a positive
    score get nothing and have no row.
    """
    own = pairs.where(~F.col("repeated") & (F.col("score") > 0)).join(shares, [*by, "tag_id"])
    return own.groupBy(*by, "movie_id").agg(
        F.first("score").alias("score"),
        F.count(F.lit(1)).alias("n_tags"),
        F.sum(F.col("allocation") * F.col("score") / F.col("total_score")).alias("allocation"),
    )


def allocate_items(
    stats: DataFrame, relevance: DataFrame, threshold: float = 2.5, min_relevance: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """Each item's share of 100, from decayed item statistics and tag relevances."""
    pairs = item_tag_pairs(stats, tags_per_item(relevance, min_relevance), by)
    return divide_over_items(pairs, reliable_shares(pairs, threshold, by), by)


def later_means(ratings: DataFrame) -> DataFrame:
    """(anchor, movie_id, outcome): the mean rating in the year after ``anchor`` of every item rated by then.

    Ratings are reduced to sums per item and year first.
    """
    yearly = ratings.groupBy("movie_id", F.year("ts").alias("year")).agg(F.avg("rating").alias("outcome"))
    first = F.min("year").over(Window.partitionBy("movie_id"))  # one row per item and year
    return yearly.withColumn("first", first).where("first < year").select(
        (F.col("year") - 1).alias("anchor"), "movie_id", "outcome"
    )


def compare_with_later(picks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per anchor year: how the picks were rated in the next year, beside all items.

    ``picked_rating`` weighs each pick by its allocation and is NULL when these sum
    to 0; picks that nobody rated later don't count. Columns: year, n_picked,
    picked_rating, all_rating, lift.
    """
    everything = outcomes.groupBy("anchor").agg(F.avg("outcome").alias("all_rating"))
    picked = picks.join(outcomes, ["anchor", "movie_id"]).groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n_picked"),
        F.try_divide(F.sum(F.col("allocation") * F.col("outcome")), F.sum("allocation")).alias("picked_rating"),
    )
    return picked.join(everything, "anchor").select(
        F.col("anchor").alias("year"), "n_picked", "picked_rating", "all_rating", (F.col("picked_rating") - F.col("all_rating")).alias("lift")
    )
