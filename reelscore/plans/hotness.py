"""Hotness jobs and the per-movie scorecard."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscore.functions.scoring import popularity_score
from reelscore.operators import categories as cat_ops
from reelscore.operators import hotness as hot_ops
from reelscore.operators import items as item_ops
from reelscore.operators import tags as tag_ops
from reelscore.plans import inputs
from reelscore.schemas import DEFAULT_AS_OF
from reelscore.sources.tables import read_raw


def rating_hotness(spark: SparkSession, folder: str, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each valid rating weighted by recency with a log-rating base and weekly decay."""
    return hot_ops.rating_hotness(inputs.valid_ratings(spark, folder), as_of).select(
        "user_id", "movie_id", "rating", "ts", "weeks", "hotness"
    )


def movie_hotness(spark: SparkSession, folder: str, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rated items by summed rating hotness, hottest first."""
    hot = hot_ops.rating_hotness(inputs.valid_ratings(spark, folder), as_of)
    per_item = hot.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.coalesce(F.sum("hotness"), F.lit(0.0)).alias("hot_sum")
    )
    return item_ops.attach_titles(per_item, inputs.catalogue(spark, folder)).select(
        "movie_id", "title", "n_ratings", "hot_sum"
    ).orderBy(F.desc("hot_sum"), F.asc("movie_id"))


def engagement_hotness(spark: SparkSession, folder: str, as_of: str | _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each movie's engagement hotness from its newest counter reading."""
    latest = hot_ops.latest_reading(read_raw(spark, folder, "movie_counters"))
    return hot_ops.engagement_hotness(latest, as_of)


def top_tag_names(labelled: DataFrame, k: int = 3, min_relevance: float = 0.5) -> DataFrame:
    """Per movie, the names of its ``k`` most relevant tags above the cut-off.

    Ties go to the smaller tag id; repeated rows count once (equal rows get
    equal dense ranks). Each window partition holds one movie's tags, at
    most one per curated tag.
    """
    w = Window.partitionBy("movie_id").orderBy(F.desc("relevance"), F.asc("tag_id"))
    ranked = tag_ops.relevant(labelled, min_relevance).withColumn("r", F.dense_rank().over(w)).where(
        F.col("r") <= k
    )
    return ranked.groupBy("movie_id").agg(
        F.transform(F.array_sort(F.collect_set(F.struct("r", "tag_name"))), lambda x: x["tag_name"]).alias(
            "top_tags"
        )
    )


def movie_scorecard(
    spark: SparkSession, folder: str, as_of_year: int = 2018, as_of: str | _dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """One summary row per rated item: plain and decayed statistics, score,
    hotness, standard genres and strongest curated tags.

    Plain, decayed and hotness aggregates come from a single pass over the
    ratings.
    """
    ratings = hot_ops.rating_hotness(item_ops.with_decay(inputs.valid_ratings(spark, folder), as_of_year), as_of)
    per_item = ratings.groupBy("movie_id").agg(
        F.avg("rating").alias("raw_avg"),
        F.count("rating").alias("raw_n"),
        F.avg("decayed").alias("decayed_avg"),
        F.count("decayed").alias("decayed_n"),
        F.coalesce(F.sum("hotness"), F.lit(0.0)).alias("hot_sum"),
    )
    items = inputs.catalogue(spark, folder)
    card = per_item.join(items, "movie_id", "inner")
    tags = top_tag_names(inputs.labelled_relevance(spark, folder))
    card = card.join(tags, "movie_id", "left")
    return card.select(
        "movie_id",
        "title",
        "release_year",
        cat_ops.listed_genres().alias("genres"),
        "raw_avg",
        "raw_n",
        "decayed_avg",
        "decayed_n",
        popularity_score("raw_n", "raw_avg").alias("score"),
        "hot_sum",
        F.coalesce("top_tags", F.array().cast("array<string>")).alias("top_tags"),
    )
