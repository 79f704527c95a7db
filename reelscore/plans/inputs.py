"""The cleaned inputs every job starts from, read from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscore.operators import cleaning, items
from reelscore.sources.tables import read_raw


def valid_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_ratings(read_raw(spark, folder, "ratings"))


def catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned items table."""
    return cleaning.clean_items(read_raw(spark, folder, "movies"))


def user_tags(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_user_tags(read_raw(spark, folder, "user_tags"))


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.tag_dictionary(read_raw(spark, folder, "genome_tags"))


def labelled_relevance(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.label_relevance(read_raw(spark, folder, "genome_scores"), dictionary(spark, folder))


def raw_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    return items.item_stats(valid_ratings(spark, folder), catalogue(spark, folder))


def decayed_item_stats(spark: SparkSession, folder: str, as_of_year: int = 2018) -> DataFrame:
    return items.item_stats_decayed(valid_ratings(spark, folder), catalogue(spark, folder), as_of_year)
