"""Movie similarity by curated tag relevance and by the users who like them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscore.operators import merges, overlap
from reelscore.operators import similarity as sim_ops
from reelscore.plans import inputs
from reelscore.session import job_path
from reelscore.sources.files import read_parquet, write_parquet
from reelscore.sources.tables import read_raw


def similar_movies_genome(spark: SparkSession, folder: str, k: int = 10, block_size: int = 2000) -> DataFrame:
    """For each movie with tag relevances, its ``k`` most similar others by cosine.

    The number of movies with vectors is counted first (one small job) to
    size the blocks so that a task holds two blocks of about ``block_size``
    vectors each.
    """
    vectors = sim_ops.relevance_vectors(read_raw(spark, folder, "genome_scores"), inputs.dictionary(spark, folder))
    n_movies = vectors.select("movie_id").count()
    return sim_ops.similar_movies(vectors, k, sim_ops.blocks_for(n_movies, block_size))


def movies_liked_together(
    spark: SparkSession, folder: str, like: float = 4.0, min_common: int = 5, k: int = 10, block_size: int = 8000
) -> DataFrame:
    """For each movie, the ``k`` others that the same users like most often.

    A user likes a movie when their latest rating of it is at least ``like``. The
    likes are saved first, because they are read several times.
    """
    latest = merges.latest_ratings(inputs.valid_ratings(spark, folder))
    likes = latest.where(latest.rating >= like).join(inputs.catalogue(spark, folder).select("movie_id"), "movie_id")
    path = job_path(spark, folder, "movies_liked_together", "likes")
    write_parquet(likes.select("user_id", "movie_id"), path)
    return overlap.liked_together(read_parquet(spark, path), k, min_common, block_size)
