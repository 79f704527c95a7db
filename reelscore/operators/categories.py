"""Genre membership and the genre allocation.

Membership is derived per item with array functions (no driver-side id
lists, no per-genre filters): each item's labels are intersected with the
vocabulary, exploded and joined once to the item statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.operators.allocation import share_of_total
from reelscore.schemas import STANDARD_GENRES


def vocabulary_array(categories: Sequence[str] = STANDARD_GENRES) -> Column:
    return F.array(*[F.lit(c) for c in categories])


def listed_genres(categories: Sequence[str] = STANDARD_GENRES) -> Column:
    """An item's distinct vocabulary labels, exact match, in order of first appearance."""
    return F.array_intersect(F.col("categories"), vocabulary_array(categories))


def items_in_category(items: DataFrame, category: str) -> DataFrame:
    """Items whose labels contain ``category`` exactly (case-sensitive, untrimmed)."""
    return items.where(F.array_contains("categories", F.lit(category)))


def category_members(stats: DataFrame, items: DataFrame, categories: Sequence[str] = STANDARD_GENRES) -> DataFrame:
    """One row per rated item and distinct vocabulary label it lists, with its statistics."""
    labels = items.select("movie_id", F.explode(listed_genres(categories)).alias("category"))
    return labels.join(stats, "movie_id", "inner").select(
        "movie_id", "title", "category", "avg_rating", "n_ratings", "sd_rating", "cv"
    )


def stats_for_category(stats: DataFrame, items: DataFrame, category: str) -> DataFrame:
    """Statistics of one category's items, labelled with it (a semi-join)."""
    members = items_in_category(items, category).select("movie_id")
    return stats.join(members, "movie_id", "left_semi").withColumn("category", F.lit(category))


def union_categories(parts: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of per-category tables; duplicates are kept."""
    return reduce(DataFrame.unionByName, parts)


def category_scores(members: DataFrame, *by: str) -> DataFrame:
    """Per category (and ``by``): unweighted mean of member means and the member count."""
    return members.groupBy(*by, "category").agg(
        F.avg("avg_rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_items")
    )


def allocate_categories(members: DataFrame, n_categories: int = 18, normalise: bool = False) -> DataFrame:
    """Genre shares of an investment from their mean ratings.

    By default each share is ``mean_rating / n_categories * 100``, which need
    not sum to 100. With ``normalise`` only members with a mean count, and
    each share is ``mean_rating`` over the total of the means, so shares sum
    to 100 (NULL when that total is 0). Ordered by share, largest first.
    """
    if normalise:
        scores = share_of_total(category_scores(members.where(F.col("avg_rating").isNotNull())), "mean_rating")
    else:
        if n_categories < 1:
            raise ValueError("n_categories must be positive")
        alloc = F.col("mean_rating") / F.lit(float(n_categories)) * F.lit(100.0)
        scores = category_scores(members).withColumn("allocation", alloc)
    return scores.select(
        "category", "mean_rating", "n_items", "allocation"
    ).orderBy(F.desc_nulls_last("allocation"), F.asc("category"))


def category_totals(members: DataFrame, value: str = "n_ratings") -> DataFrame:
    """Per category: member count and the sum of a measure."""
    return members.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(value).alias("total_ratings")
    )
