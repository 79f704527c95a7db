"""Raw-to-clean ingest jobs and the reviews of what cleaning drops."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.operators import cleaning
from reelscore.operators.tags import relevant
from reelscore.plans import inputs
from reelscore.session import job_path
from reelscore.sources.files import read_parquet, write_parquet
from reelscore.sources.tables import read_raw


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_parquet(df, path)
    return read_parquet(spark, path)


def ingest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw ratings into the typed ratings table and write it.

    Returns the table as written; a rerun replaces it with the same rows.
    """
    return _write_and_read(spark, inputs.valid_ratings(spark, folder), job_path(spark, folder, "ingest_ratings"))


def ingest_user_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Clean free-text user tags into lower-case alphanumeric tags and write them."""
    return _write_and_read(spark, inputs.user_tags(spark, folder), job_path(spark, folder, "ingest_user_tags"))


def ingest_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the catalogue into the items table and write it."""
    return _write_and_read(spark, inputs.catalogue(spark, folder), job_path(spark, folder, "ingest_movies"))


def load_tag_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The curated tag dictionary: one trimmed name per tag id."""
    return inputs.dictionary(spark, folder)


def ingest_genome_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Label every relevance row with its curated tag name and write the table."""
    return _write_and_read(
        spark, inputs.labelled_relevance(spark, folder), job_path(spark, folder, "ingest_genome_scores")
    )


def ingest_catalogue(spark: SparkSession, folder: str, min_relevance: float = 0.5) -> DataFrame:
    """Save the four cleaned tables and return the catalogue with what they say about each item.

    ``folder`` may hold the raw CSV files of a download. Every item has its rating
    count and mean, its distinct user tags and its relevant curated tags; the lists
    are sorted and empty if there are none.
    """
    ratings, items, tags, relevance = (
        _write_and_read(spark, cleaned(spark, folder), job_path(spark, folder, "ingest_catalogue", name))
        for name, cleaned in (
            ("ratings", inputs.valid_ratings),
            ("items", inputs.catalogue),
            ("user_tags", inputs.user_tags),
            ("tag_relevance", inputs.labelled_relevance),
        )
    )
    rated = ratings.groupBy("movie_id").agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    used = tags.groupBy("movie_id").agg(F.array_sort(F.collect_set("tag")).alias("user_tags"))
    named = relevant(relevance, min_relevance).groupBy("movie_id")
    named = named.agg(F.array_sort(F.collect_set("tag_name")).alias("relevant_tags"))
    none = F.array().cast("array<string>")
    joined = items.join(rated, "movie_id", "left").join(used, "movie_id", "left").join(named, "movie_id", "left")
    return joined.select(
        "movie_id",
        "title",
        "release_year",
        "categories",
        F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
        "avg_rating",
        F.coalesce("user_tags", none).alias("user_tags"),
        F.coalesce("relevant_tags", none).alias("relevant_tags"),
    )


def ingest_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four ingests, write their tables and report rows read and kept.

    Every table is written with replace semantics, so rerunning after a stop
    leaves the same four tables and returns the same counts.
    """
    tables = [
        ("ratings", "ratings", inputs.valid_ratings),
        ("user_tags", "user_tags", inputs.user_tags),
        ("items", "movies", inputs.catalogue),
        ("tag_relevance", "genome_scores", inputs.labelled_relevance),
    ]
    parts = []
    for table_name, raw_name, cleaned in tables:
        path = job_path(spark, folder, "ingest_all_tables", table_name)
        written = _write_and_read(spark, cleaned(spark, folder), path)
        read = read_raw(spark, folder, raw_name).agg(F.count(F.lit(1)).alias("rows_read"))
        kept = written.agg(F.count(F.lit(1)).alias("rows_written"))
        parts.append(
            read.select(
                F.lit(table_name).alias("table_name"),
                F.col("rows_read"),
                kept.scalar().alias("rows_written"),
            )
        )
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("rows_dropped", F.col("rows_read") - F.col("rows_written"))


def rejected_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rating lines that cleaning drops, with the reason, written beside the clean table."""
    rejected = cleaning.rejected_ratings(read_raw(spark, folder, "ratings"))
    return _write_and_read(spark, rejected, job_path(spark, folder, "rejected_ratings"))


def rejected_user_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Raw user-tag rows that cleaning drops, with the reason."""
    return cleaning.rejected_user_tags(read_raw(spark, folder, "user_tags"))


def rejected_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue rows that cleaning drops, with the reason."""
    return cleaning.rejected_movies(read_raw(spark, folder, "movies"))


def tag_dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Curated tag ids on more than one dictionary line, and the name kept."""
    return cleaning.tag_dictionary_conflicts(read_raw(spark, folder, "genome_tags"))


def unmatched_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings whose movie is missing from the cleaned catalogue, per movie id.

    Ratings are counted per id first (map-side combine), then the item ids
    are anti-joined, so the ratings themselves never shuffle.
    """
    counts = inputs.valid_ratings(spark, folder).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    missing = counts.join(inputs.catalogue(spark, folder).select("movie_id"), "movie_id", "left_anti")
    raw_ids = read_raw(spark, folder, "movies").select("movie_id").distinct().withColumn("in_catalogue", F.lit(True))
    return (
        missing.join(raw_ids, "movie_id", "left")
        .select("movie_id", "n_ratings", F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"))
        .orderBy(F.desc("n_ratings"), F.asc("movie_id"))
    )
