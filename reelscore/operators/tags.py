"""Curated-tag scoring: pairing tags with item statistics and rolling them up.

A tag-item pair is a relevance row above the cut-off whose item has
statistics; its score is the item's popularity score. Relevance filters
pairs and never weights them. Aggregates are keyed by ``tag_id`` and names are
attached afterwards, so the strings never travel through the shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.functions.scoring import popularity_score
from reelscore.operators.allocation import allocate_over_threshold

# Spread as a share of the mean below which values count as equal.
ROUNDING = 1e-10


def relevant(labelled: DataFrame, min_relevance: float = 0.5) -> DataFrame:
    """Relevance rows strictly above the cut-off; NULL relevance drops out."""
    return labelled.where(F.col("relevance") > F.lit(float(min_relevance)))


def tag_item_scores(labelled: DataFrame, stats: DataFrame, min_relevance: float = 0.5) -> DataFrame:
    """Each relevant tag-item pair with the item's mean, count and score.

    Repeated relevance rows give repeated pairs. The score is NULL for an
    item with no counted rating and 0 for one rated once.
    """
    pairs = relevant(labelled, min_relevance).join(
        stats.select("movie_id", "avg_rating", "n_ratings"), "movie_id", "inner"
    )
    return pairs.select(
        "tag_id",
        "tag_name",
        "movie_id",
        "relevance",
        "avg_rating",
        "n_ratings",
        popularity_score("n_ratings", "avg_rating").alias("score"),
    )


def pair_scores(labelled: DataFrame, stats: DataFrame, min_relevance: float = 0.5) -> DataFrame:
    """``(tag_id, score)`` of every relevant pair, without names."""
    return tag_item_scores(labelled, stats, min_relevance).select("tag_id", "movie_id", "score")


def without_rounding(sd: Column, mean: Column) -> Column:
    """``sd``, or 0 where it is only what summing equal values in another order leaves."""
    return F.when(sd > F.abs(mean) * F.lit(ROUNDING), sd).when(sd.isNotNull(), F.lit(0.0))


def score_summary(pairs: DataFrame, *by: str) -> DataFrame:
    """Per tag id (or ``by``): mean, population stddev and count of the non-null pair scores.

    The spread of scores that are equal up to rounding is 0.
    """
    summary = pairs.groupBy(*(by or ("tag_id",))).agg(
        F.avg("score").alias("mean_score"),
        F.stddev_pop("score").alias("sd_score"),
        F.count("score").alias("n_items"),
    )
    return summary.withColumn("sd_score", without_rounding(F.col("sd_score"), F.col("mean_score")))


def attach_tag_names(per_tag: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Put the dictionary name on a result with one row per tag id."""
    return per_tag.join(dictionary, "tag_id", "inner")


def tag_ranking(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tags by mean pair score, largest first (NULL last), ties by tag id."""
    summary = score_summary(pairs).select("tag_id", "mean_score", "n_items")
    return (
        attach_tag_names(summary, dictionary)
        .select("tag_id", "tag_name", "mean_score", "n_items")
        .orderBy(F.desc_nulls_last("mean_score"), F.asc("tag_id"))
    )


def tag_name_ranking(named_pairs: DataFrame) -> DataFrame:
    """Tag names by mean pair score; ids sharing a name are pooled."""
    return (
        named_pairs.groupBy("tag_name")
        .agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_items"))
        .orderBy(F.desc_nulls_last("mean_score"), F.asc("tag_name"))
    )


def tag_reliability(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per tag: mean and population stddev of pair scores and their ratio.

    ``reliability = mean_score / sd_score`` is a ratio across the tag's items,
    not a z-score; it is NULL when the spread is 0, e.g. for a tag with one
    item or with items whose scores are equal up to rounding. Tags with few items whose scores happen to be close get a very
    large ratio; that is the formula, kept as it is.
    """
    summary = score_summary(pairs).withColumn(
        "reliability", F.try_divide(F.col("mean_score"), F.col("sd_score"))
    )
    return attach_tag_names(summary, dictionary).select(
        "tag_id", "tag_name", "mean_score", "sd_score", "reliability"
    )


def allocate_tags_reliable(
    pairs: DataFrame, dictionary: DataFrame, threshold: float = 2.5, exclude: Sequence[int] = ()
) -> DataFrame:
    """Split 100% over tags by how far their reliability exceeds ``threshold``."""
    return allocate_over_threshold(tag_reliability(pairs, dictionary), "reliability", threshold, "tag_id", exclude)


def allocate_tags_mean(
    pairs: DataFrame, dictionary: DataFrame, threshold: float = 7.0, exclude: Sequence[int] = ()
) -> DataFrame:
    """Split 100% over tags by how far their mean score exceeds ``threshold``."""
    ranking = tag_ranking(pairs, dictionary).select("tag_id", "tag_name", "mean_score")
    return allocate_over_threshold(ranking, "mean_score", threshold, "tag_id", exclude)
