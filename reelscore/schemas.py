"""Declared schemas of the raw input tables and the fixed genre vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("epoch", T.LongType()),
    ]
)

RAW_MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

RAW_USER_TAGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("epoch", T.LongType()),
    ]
)

RAW_GENOME_TAGS = T.StructType(
    [
        T.StructField("tag_id", T.LongType()),
        T.StructField("tag", T.StringType()),
    ]
)

RAW_GENOME_SCORES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag_id", T.LongType()),
        T.StructField("relevance", T.DoubleType()),
    ]
)

RAW_MOVIE_COUNTERS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("uploaded_at", T.TimestampType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("plays", T.LongType()),
        T.StructField("downloads", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("favourites", T.LongType()),
    ]
)

RAW_SCHEMAS = {
    "ratings": RAW_RATINGS,
    "movies": RAW_MOVIES,
    "user_tags": RAW_USER_TAGS,
    "genome_tags": RAW_GENOME_TAGS,
    "genome_scores": RAW_GENOME_SCORES,
    "movie_counters": RAW_MOVIE_COUNTERS,
}

# The 18 standard genre labels that the genre allocation uses; other labels
# in the catalogue (such as IMAX) are ignored. Matching is exact and
# case-sensitive.
STANDARD_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)

# Time anchor of the analysis: the moment the rating data ends.
DEFAULT_AS_OF = "2018-09-26 07:59:09"
DEFAULT_AS_OF_YEAR = 2018
