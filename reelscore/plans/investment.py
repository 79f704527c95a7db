"""Jobs that decide which movies to invest in and test the decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators import investment, resampling
from reelscore.operators import items as item_ops
from reelscore.operators import tags as tag_ops
from reelscore.plans import inputs
from reelscore.session import job_path
from reelscore.sources.files import read_parquet, write_parquet


def movie_allocation(
    spark: SparkSession, folder: str, threshold: float = 2.5, min_relevance: float = 0.5, as_of_year: int = 2018
) -> DataFrame:
    """Each movie's percentage of the investment: the reliable tags' shares, divided over their movies.

    The decayed item statistics are saved first; tags and movies are then
    allocated from the saved table without another look at the ratings.
    """
    path = job_path(spark, folder, "movie_allocation", str(as_of_year))
    write_parquet(inputs.decayed_item_stats(spark, folder, as_of_year), path)
    stats = read_parquet(spark, path)
    shares = investment.allocate_items(stats, inputs.labelled_relevance(spark, folder), threshold, min_relevance)
    return (
        shares.join(stats.select("movie_id", "title"), "movie_id")
        .select("movie_id", "title", "score", "n_tags", "allocation")
        .orderBy(F.desc("allocation"), "movie_id")
    )


def allocation_backtest(spark: SparkSession, folder: str, threshold: float = 2.5, min_relevance: float = 0.5) -> DataFrame:
    """For every year: did the movies picked with its knowledge do better in the next year than the average movie?

    The statistics of all anchor years come from one pass over the ratings, and a
    year's picks use no later rating.
    """
    titles = inputs.catalogue(spark, folder).select("movie_id")
    ratings = inputs.valid_ratings(spark, folder)
    stats = item_ops.stats_by_anchor_year(ratings).join(titles, "movie_id")
    picks = investment.allocate_items(stats, inputs.labelled_relevance(spark, folder), threshold, min_relevance, ("anchor",))
    outcomes = investment.later_means(ratings).join(titles, "movie_id")
    return investment.compare_with_later(picks, outcomes).orderBy("year")


def tag_allocation_confidence(
    spark: SparkSession,
    folder: str,
    resamples: int = 1000,
    seed: int = 42,
    threshold: float = 2.5,
    min_relevance: float = 0.5,
    as_of_year: int = 2018,
) -> DataFrame:
    """Each tag's share of the investment, and how far it depends on the films that happen to be in the data.

    ``kept_share`` is the fraction of resamples of the films in which the tag gets
    money at all; ``low`` and ``high`` are the 5th and 95th percentile of its share.
    """
    path = job_path(spark, folder, "tag_allocation_confidence", str(as_of_year))
    write_parquet(inputs.decayed_item_stats(spark, folder, as_of_year), path)
    stats, relevance, dictionary = read_parquet(spark, path), inputs.labelled_relevance(spark, folder), inputs.dictionary(spark, folder)
    allocation = tag_ops.allocate_tags_reliable(tag_ops.pair_scores(relevance, stats, min_relevance), dictionary, threshold)
    item_tags = investment.tags_per_item(relevance, min_relevance).select("movie_id", F.col("tags.tag_id").alias("ids"))
    scored = item_ops.with_popularity(stats).where("score is not null").join(item_tags, "movie_id")
    vocabulary = [r.tag_id for r in dictionary.select("tag_id").orderBy("tag_id").collect()]
    ranges = resampling.share_ranges(resampling.resampled_reliability(scored, vocabulary, resamples, seed), threshold, resamples)
    none = F.lit(0.0)
    return allocation.join(ranges, "tag_id", "left").select(
        "tag_id", "tag_name", "allocation", *[F.coalesce(c, none).alias(c) for c in ("kept_share", "low", "high")]
    )
