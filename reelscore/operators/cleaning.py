"""Typing and cleaning of the raw tables, and the rows that cleaning drops.

Every cleaner keeps the rows the analysis can use and drops the rest with
column expressions only; the matching ``rejected_*`` function lists the
dropped rows with the first rule they break, so the two together account for
every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.functions.time import epoch_to_ntz

# A whole tag made only of ASCII letters and digits (\A and \z anchor the
# whole string; $ would also accept a trailing newline).
ALNUM_TAG = r"\A[A-Za-z0-9]+\z"
# A title that is nothing but a year in parentheses.
YEAR_ONLY_TITLE = r"\A\([0-9]{4}\)\z"
# A year in parentheses anywhere in a title; the first one is the release year.
YEAR_IN_TITLE = r"\(([0-9]{4})\)"


def rating_reject_reason() -> Column:
    """First failing check of a raw rating row, NULL when it is valid."""
    return (
        F.when(F.col("movie_id").isNull(), F.lit("no movie_id"))
        .when(F.col("rating").isNull(), F.lit("no rating"))
        .when(F.col("epoch").isNull(), F.lit("no epoch"))
        .when(F.col("epoch") <= 0, F.lit("epoch not positive"))
    )


def valid_rating_condition() -> Column:
    return (
        F.col("movie_id").isNotNull()
        & F.col("rating").isNotNull()
        & F.col("epoch").isNotNull()
        & (F.col("epoch") > 0)
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Valid ratings: movie, rating and a positive epoch present.

    No range check and no de-duplication: out-of-range values, re-rates and
    repeated lines all stay. ``ts`` is the epoch as UTC time without a zone.
    """
    return raw.where(valid_rating_condition()).select(
        "user_id", "movie_id", "rating", epoch_to_ntz("epoch").alias("ts")
    )


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Raw rating rows that :func:`clean_ratings` drops, with the reason."""
    return raw.select("user_id", "movie_id", "rating", "epoch", rating_reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def user_tag_reject_reason() -> Column:
    tag = F.col("tag")
    return (
        F.when(tag.isNull(), F.lit("no tag"))
        .when(tag == F.lit(""), F.lit("empty tag"))
        .when(~tag.rlike(ALNUM_TAG), F.lit("not alphanumeric"))
        .when(F.col("epoch").isNull(), F.lit("no epoch"))
    )


def clean_user_tags(raw: DataFrame) -> DataFrame:
    """Tags made only of ASCII letters and digits, lower-cased, with a timestamp.

    Any other character anywhere in the tag, spaces at either end included,
    drops the row. Epoch 0 and negative epochs are kept.
    """
    keep = F.col("tag").rlike(ALNUM_TAG) & F.col("epoch").isNotNull()
    return raw.where(keep).select(
        "user_id", "movie_id", F.lower("tag").alias("tag"), epoch_to_ntz("epoch").alias("ts")
    )


def rejected_user_tags(raw: DataFrame) -> DataFrame:
    """Raw user-tag rows that :func:`clean_user_tags` drops, with the reason."""
    return raw.select("user_id", "movie_id", "tag", "epoch", user_tag_reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def movie_reject_reason() -> Column:
    return (
        F.when(F.col("title").isNull(), F.lit("no title"))
        .when(F.col("genres").isNull() | (F.col("genres") == F.lit("")), F.lit("no genres"))
        .when(F.col("title").rlike(YEAR_ONLY_TITLE), F.lit("year only"))
    )


def clean_items(raw: DataFrame, missing_year: int | None = None) -> DataFrame:
    """The items table: release year split out of the title, genres split on '|'.

    ``release_year`` is the first ``(dddd)`` group of the title; every such
    group is then removed and surrounding spaces trimmed. A range such as
    ``(2004–2007)`` is not a year. ``missing_year`` replaces a missing year
    (NULL by default). Genre labels keep their order, repeats, case and spaces.
    """
    year = F.regexp_extract("title", YEAR_IN_TITLE, 1)
    release_year = F.when(year != F.lit(""), year.cast("int"))
    if missing_year is not None:
        release_year = F.coalesce(release_year, F.lit(int(missing_year)))
    keep = (
        F.col("title").isNotNull()
        & F.col("genres").isNotNull()
        & (F.col("genres") != F.lit(""))
        & ~F.col("title").rlike(YEAR_ONLY_TITLE)
    )
    return raw.where(keep).select(
        "movie_id",
        F.trim(F.regexp_replace("title", YEAR_IN_TITLE, "")).alias("title"),
        release_year.alias("release_year"),
        F.split("genres", r"\|").alias("categories"),
    )


def rejected_movies(raw: DataFrame) -> DataFrame:
    """Catalogue rows that :func:`clean_items` drops, with the reason."""
    return raw.select("movie_id", "title", "genres", movie_reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def tag_dictionary(genome_tags: DataFrame) -> DataFrame:
    """One trimmed name per curated tag id.

    Lines without a name are ignored; names lose leading and trailing U+0020
    spaces only. When an id has several names the greatest in code-point
    order wins, so the result does not depend on line order.
    """
    return (
        genome_tags.where(F.col("tag").isNotNull())
        .groupBy("tag_id")
        .agg(F.max(F.trim("tag")).alias("tag_name"))
    )


def tag_dictionary_conflicts(genome_tags: DataFrame) -> DataFrame:
    """Tag ids on two or more dictionary lines, their names and the one kept."""
    trimmed = F.trim("tag")
    return (
        genome_tags.groupBy("tag_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.array_sort(F.collect_set(trimmed)).alias("names"),
            F.max(trimmed).alias("kept"),
        )
        .where(F.col("n_lines") >= 2)
    )


def label_relevance(genome_scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Name every item-tag relevance row; rows of unknown tag ids drop out.

    The dictionary holds one row per curated tag, so Spark's size estimate
    normally broadcasts it; the join never shuffles the relevance rows.
    """
    return genome_scores.join(dictionary, "tag_id", "inner").select("movie_id", "tag_id", "tag_name", "relevance")
