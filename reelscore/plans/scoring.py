"""Item statistics, tag scores and the tag allocation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelscore.functions.scoring import excess_over
from reelscore.operators import categories as cat_ops
from reelscore.operators import items as item_ops
from reelscore.operators import tags as tag_ops
from reelscore.operators.allocation import top_k
from reelscore.operators.distributions import count_below
from reelscore.plans import inputs
from reelscore.session import job_path
from reelscore.sources.files import read_parquet, write_csv, write_parquet


def item_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Plain mean and count per rated item with its title; also exported as CSV."""
    path = job_path(spark, folder, "item_rating_stats", "table")
    write_parquet(inputs.raw_item_stats(spark, folder), path)
    stats = read_parquet(spark, path)
    write_csv(stats, job_path(spark, folder, "item_rating_stats", "csv"))
    return stats


def decayed_ratings(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    """Every valid rating with its UTC year and its recency-weighted value."""
    return item_ops.with_decay(inputs.valid_ratings(spark, folder), as_of_year).select(
        "user_id", "movie_id", "rating", "ts", "year", "decayed"
    )


def item_stats_decayed(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    """Decayed per-item statistics, saved for the allocation jobs.

    Returns the saved table, so later steps read it instead of recomputing.
    """
    path = job_path(spark, folder, "item_stats_decayed", str(as_of_year))
    write_parquet(inputs.decayed_item_stats(spark, folder, as_of_year), path)
    return read_parquet(spark, path)


def item_popularity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each rated item scored ``ln(n_ratings) * avg_rating`` on plain statistics."""
    return item_ops.with_popularity(inputs.raw_item_stats(spark, folder))


def top_movies_by_score(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` items with the highest popularity score, ranked."""
    top = top_k(item_ops.with_popularity(inputs.raw_item_stats(spark, folder)), "score", "movie_id", k)
    # The window sees at most k rows: the limit runs first.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("score"), F.asc("movie_id")))
    return top.select(
        rank.alias("rank"), "movie_id", "title", "avg_rating", "n_ratings", "score"
    ).orderBy("rank")


def support_filtered_stats(
    spark: SparkSession, folder: str, above: int | None = 10, below: int | None = None
) -> DataFrame:
    """Plain item statistics of items rated more than ``above`` (and fewer than ``below``) times."""
    return item_ops.filter_support(inputs.raw_item_stats(spark, folder), above, below)


def decay_effect_per_movie(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    """Plain against recency-weighted mean per rated item, from one pass over ratings."""
    both = item_ops.raw_and_decayed_stats(inputs.valid_ratings(spark, folder), as_of_year)
    return item_ops.attach_titles(both, inputs.catalogue(spark, folder)).select(
        "movie_id",
        "title",
        "raw_avg",
        "raw_n",
        "decayed_avg",
        "decayed_n",
        F.try_divide(F.col("decayed_avg"), F.col("raw_avg")).alias("ratio"),
    )


def _decayed_pairs(spark: SparkSession, folder: str, as_of_year: int, min_relevance: float) -> DataFrame:
    stats = inputs.decayed_item_stats(spark, folder, as_of_year)
    return tag_ops.pair_scores(inputs.labelled_relevance(spark, folder), stats, min_relevance)


def tag_item_scores(
    spark: SparkSession, folder: str, min_relevance: float = 0.5, as_of_year: int = 2018
) -> DataFrame:
    """Strongly relevant tag-item pairs with the item's decayed statistics and score."""
    stats = inputs.decayed_item_stats(spark, folder, as_of_year)
    return tag_ops.tag_item_scores(inputs.labelled_relevance(spark, folder), stats, min_relevance)


def tag_ranking_raw(spark: SparkSession, folder: str, min_relevance: float = 0.5) -> DataFrame:
    """Tag names ranked by the mean plain popularity score of their relevant items."""
    stats = inputs.raw_item_stats(spark, folder)
    named = tag_ops.tag_item_scores(inputs.labelled_relevance(spark, folder), stats, min_relevance)
    return tag_ops.tag_name_ranking(named)


def tag_ranking_decayed(
    spark: SparkSession, folder: str, min_relevance: float = 0.5, as_of_year: int = 2018
) -> DataFrame:
    """Tags ranked by the mean decayed popularity score of their relevant items."""
    pairs = _decayed_pairs(spark, folder, as_of_year, min_relevance)
    return tag_ops.tag_ranking(pairs, inputs.dictionary(spark, folder))


def tag_reliability(
    spark: SparkSession, folder: str, min_relevance: float = 0.5, as_of_year: int = 2018
) -> DataFrame:
    """Per tag: mean and spread of its items' decayed scores and their ratio."""
    pairs = _decayed_pairs(spark, folder, as_of_year, min_relevance)
    return tag_ops.tag_reliability(pairs, inputs.dictionary(spark, folder))


def tag_allocation_reliable(
    spark: SparkSession,
    folder: str,
    threshold: float = 2.5,
    min_relevance: float = 0.5,
    as_of_year: int = 2018,
    exclude: Sequence[int] = (),
) -> DataFrame:
    """Split 100% of an investment over tags by how far their reliability exceeds a threshold."""
    pairs = _decayed_pairs(spark, folder, as_of_year, min_relevance)
    return tag_ops.allocate_tags_reliable(pairs, inputs.dictionary(spark, folder), threshold, exclude)


def tag_allocation_mean(
    spark: SparkSession,
    folder: str,
    threshold: float = 7.0,
    min_relevance: float = 0.5,
    as_of_year: int = 2018,
    exclude: Sequence[int] = (),
) -> DataFrame:
    """Split 100% of an investment over tags by how far their mean score exceeds a threshold."""
    pairs = _decayed_pairs(spark, folder, as_of_year, min_relevance)
    return tag_ops.allocate_tags_mean(pairs, inputs.dictionary(spark, folder), threshold, exclude)


def relevance_threshold_sweep(
    spark: SparkSession,
    folder: str,
    cutoffs: Sequence[float] = (0.5, 0.6, 0.7, 0.8, 0.9),
    as_of_year: int = 2018,
) -> DataFrame:
    """Per relevance cut-off and tag: mean decayed score of the pairs above the cut-off.

    The pairs are joined once at the lowest cut-off; each pair is then
    repeated for every cut-off below its relevance (at most ``len(cutoffs)``
    times) and aggregated by (cut-off, tag).
    """
    levels = sorted(float(c) for c in cutoffs)
    stats = inputs.decayed_item_stats(spark, folder, as_of_year)
    pairs = tag_ops.tag_item_scores(inputs.labelled_relevance(spark, folder), stats, levels[0])
    cut = F.array(*[F.lit(c) for c in levels])
    expanded = pairs.select("tag_id", "score", "relevance", F.explode(cut).alias("min_relevance")).where(
        F.col("min_relevance") < F.col("relevance")
    )
    return expanded.groupBy("min_relevance", "tag_id").agg(
        F.avg("score").alias("mean_score"), F.count("score").alias("n_items")
    )


def allocation_threshold_sweep(
    spark: SparkSession,
    folder: str,
    thresholds: Sequence[float] = (1.5, 2.0, 2.5, 3.0, 4.0),
    min_relevance: float = 0.5,
    as_of_year: int = 2018,
) -> DataFrame:
    """How many tags the reliability allocation keeps at each threshold, and the top share.

    Tag reliabilities are computed once; each tag row is repeated for the
    thresholds it passes and aggregated per threshold. The top tag is the one
    with the greatest excess (hence allocation), ties by smaller tag id.
    """
    levels = sorted(float(t) for t in thresholds)
    if any(t <= 0 for t in levels):
        raise ValueError("thresholds must be positive")
    pairs = _decayed_pairs(spark, folder, as_of_year, min_relevance)
    rel = tag_ops.score_summary(pairs).withColumn(
        "reliability", F.try_divide(F.col("mean_score"), F.col("sd_score"))
    )
    arr = F.array(*[F.lit(t) for t in levels])
    kept = rel.select("tag_id", "reliability", F.explode(arr).alias("threshold")).where(
        F.col("threshold") <= F.col("reliability")
    ).withColumn("excess", (F.col("reliability") - F.col("threshold")) / F.col("threshold") * F.lit(100.0))
    per_level = kept.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n_tags"),
        F.sum("excess").alias("total_excess"),
        F.max(F.struct(F.col("excess"), (-F.col("tag_id")).alias("neg_id"))).alias("top"),
    )
    schema = T.StructType([T.StructField("threshold", T.DoubleType(), False)])
    grid = spark.createDataFrame([(t,) for t in levels], schema)
    out = F.broadcast(grid).join(per_level, "threshold", "left")
    return out.select(
        "threshold",
        F.coalesce("n_tags", F.lit(0).cast("bigint")).alias("n_tags"),
        "total_excess",
        (-F.col("top.neg_id")).alias("top_tag_id"),
        (F.try_divide(F.col("top.excess"), F.col("total_excess")) * F.lit(100.0)).alias("top_allocation"),
    ).orderBy("threshold")


def tag_rank_shift(
    spark: SparkSession, folder: str, min_relevance: float = 0.5, as_of_year: int = 2018
) -> DataFrame:
    """How far each tag moves in the ranking when ratings are weighted by recency.

    Plain and decayed item statistics come from one pass over the ratings,
    and the relevance join runs once for both scores. The two rankings are
    windows over the per-tag table, one row per curated tag.
    """
    both = item_ops.attach_titles(
        item_ops.raw_and_decayed_stats(inputs.valid_ratings(spark, folder), as_of_year),
        inputs.catalogue(spark, folder),
    )
    pairs = tag_ops.relevant(inputs.labelled_relevance(spark, folder), min_relevance).join(
        both.select("movie_id", "raw_avg", "raw_n", "decayed_avg", "decayed_n"), "movie_id", "inner"
    )
    per_tag = pairs.groupBy("tag_id").agg(
        F.avg(F.ln("raw_n") * F.col("raw_avg")).alias("raw_score"),
        F.avg(F.ln("decayed_n") * F.col("decayed_avg")).alias("decayed_score"),
    ).where(F.col("raw_score").isNotNull() & F.col("decayed_score").isNotNull())
    named = tag_ops.attach_tag_names(per_tag, inputs.dictionary(spark, folder))
    # Scores that are equal in exact arithmetic can differ in their last bits
    # with the summation order; ranking on 9 decimals lets such ties fall to
    # the tag id as intended.
    rank_raw = F.row_number().over(Window.orderBy(F.desc(F.round("raw_score", 9)), F.asc("tag_id")))
    rank_dec = F.row_number().over(Window.orderBy(F.desc(F.round("decayed_score", 9)), F.asc("tag_id")))
    ranked = named.withColumn("rank_raw", rank_raw).withColumn("rank_decayed", rank_dec)
    return ranked.select(
        "tag_id",
        "tag_name",
        "raw_score",
        "decayed_score",
        "rank_raw",
        "rank_decayed",
        (F.col("rank_raw") - F.col("rank_decayed")).alias("shift"),
    )


def tag_mean_vs_items(
    spark: SparkSession, folder: str, min_relevance: float = 0.5, as_of_year: int = 2018
) -> DataFrame:
    """Where each tag's mean decayed score falls among all items' decayed scores."""
    stats = inputs.decayed_item_stats(spark, folder, as_of_year)
    pairs = tag_ops.pair_scores(inputs.labelled_relevance(spark, folder), stats, min_relevance)
    ranking = tag_ops.tag_ranking(pairs, inputs.dictionary(spark, folder)).where(F.col("mean_score").isNotNull())
    population = item_ops.with_popularity(stats).where(F.col("score").isNotNull()).select("score")
    placed = count_below(population, "score", ranking, "mean_score")
    return placed.select("tag_id", "tag_name", "mean_score", "pct_below", "z_score")


def allocation_report(
    spark: SparkSession,
    folder: str,
    threshold: float = 2.5,
    n_categories: int = 18,
    min_relevance: float = 0.5,
    as_of_year: int = 2018,
) -> DataFrame:
    """The allocation job's whole output: tag and genre shares in one table.

    The decayed item statistics are computed once and saved; both parts read
    the saved table. Each part is also exported as a CSV report with a
    header (one file each: a report has at most one row per tag or genre).
    """
    stats_path = job_path(spark, folder, "allocation_report", "item_stats")
    write_parquet(inputs.decayed_item_stats(spark, folder, as_of_year), stats_path)
    stats = read_parquet(spark, stats_path)
    dictionary = inputs.dictionary(spark, folder)
    pairs = tag_ops.pair_scores(inputs.labelled_relevance(spark, folder), stats, min_relevance)
    tags = tag_ops.allocate_tags_reliable(pairs, dictionary, threshold)
    members = cat_ops.category_members(stats, inputs.catalogue(spark, folder))
    genres = cat_ops.allocate_categories(members, n_categories)
    write_csv(tags, job_path(spark, folder, "allocation_report", "tags"), single_file=True)
    write_csv(genres, job_path(spark, folder, "allocation_report", "genres"), single_file=True)
    tag_part = tags.select(
        F.lit("tag").alias("kind"),
        F.col("tag_id").alias("id"),
        F.col("tag_name").alias("name"),
        F.col("reliability").alias("score"),
        "allocation",
    )
    genre_part = genres.select(
        F.lit("category").alias("kind"),
        F.lit(None).cast("bigint").alias("id"),
        F.col("category").alias("name"),
        F.col("mean_rating").alias("score"),
        "allocation",
    )
    return tag_part.unionByName(genre_part)


def tag_allocation_by_year(
    spark: SparkSession, folder: str, threshold: float = 2.5, min_relevance: float = 0.5
) -> DataFrame:
    """The reliability allocation with each calendar year as the anchor: how stable the tag shares are.

    The relevant pairs are joined once to the statistics of all anchor years.
    Scores that are equal up to rounding have no spread, so their tag is left out.
    """
    stats = item_ops.stats_by_anchor_year(inputs.valid_ratings(spark, folder))
    stats = stats.join(inputs.catalogue(spark, folder).select("movie_id"), "movie_id")
    pairs = tag_ops.relevant(inputs.labelled_relevance(spark, folder), min_relevance).select("movie_id", "tag_id")
    scored = item_ops.with_popularity(pairs.join(stats, "movie_id"))
    per_tag = tag_ops.score_summary(scored, "anchor", "tag_id").where("sd_score > 0")
    ratio = F.col("mean_score") / F.col("sd_score")
    kept = per_tag.withColumn("reliability", ratio).where(F.col("reliability") >= F.lit(float(threshold)))
    excess = kept.withColumn("excess", excess_over("reliability", threshold))
    # One row per kept tag and year reaches the window.
    share = F.try_divide(F.col("excess"), F.sum("excess").over(Window.partitionBy("anchor"))) * F.lit(100.0)
    return (
        tag_ops.attach_tag_names(excess.withColumn("allocation", share), inputs.dictionary(spark, folder))
        .select(F.col("anchor").alias("year"), "tag_id", "tag_name", "mean_score", "reliability", "allocation")
        .orderBy("year", F.desc_nulls_last("allocation"), "tag_id")
    )
