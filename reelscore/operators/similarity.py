"""Exact top-k cosine similarity between movies' curated-tag relevance vectors.

Every movie must be compared with every other for an exact answer, but the
pairs are never materialised as rows. Movies are hashed into blocks; each
task receives two blocks (a cogroup keyed by the block pair), multiplies
their normalised vectors as dense matrices in numpy and emits only each
movie's best ``k`` partners within that block, for both blocks of the
pair. A final window keeps the best ``k`` of each movie's ``n_blocks * k``
candidates. Task memory is two blocks of dense vectors (``block_size``
movies each; 10,000 movies by 1,128 tags is about 90 MB), whatever the
number of movies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("other_movie_id", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def relevance_vectors(genome_scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One sparse unit vector per movie: sorted tag ids and normalised relevances.

    Rows of tags outside the dictionary are ignored, copies of a row count
    once and NULL relevance counts as 0. Movies whose vector is all zero are
    left out.
    """
    entries = (
        genome_scores.join(dictionary.select("tag_id"), "tag_id", "inner")
        .groupBy("movie_id", "tag_id")
        .agg(F.coalesce(F.max("relevance"), F.lit(0.0)).alias("r"))
        .where(F.col("r") != 0.0)
    )
    # One entry per curated tag at most, so each list is bounded by the dictionary.
    vectors = entries.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("tag_id", "r"))).alias("e"),
        F.sqrt(F.sum(F.col("r") * F.col("r"))).alias("norm"),
    )
    return vectors.where(F.col("norm") > 0).select(
        "movie_id",
        F.transform("e", lambda x: x["tag_id"]).alias("tags"),
        F.transform("e", lambda x: x["r"] / F.col("norm")).alias("vals"),
    )


def _dense(pdf: pd.DataFrame, index: dict) -> np.ndarray:
    m = np.zeros((len(pdf), len(index)), dtype=np.float64)
    for i, (tags, vals) in enumerate(zip(pdf["tags"], pdf["vals"])):
        cols = np.fromiter((index[t] for t in tags), dtype=np.int64, count=len(tags))
        m[i, cols] = np.asarray(vals, dtype=np.float64)
    return m


def _top_k_rows(sims: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray, k: int):
    """Best ``k`` columns of each row (largest first, ties by smaller id), self excluded."""
    out_m, out_o, out_s = [], [], []
    for i, mid in enumerate(row_ids):
        keep = col_ids != mid
        ids = col_ids[keep]
        vals = sims[i][keep]
        order = np.lexsort((ids, -vals))[:k]
        out_m.append(np.full(len(order), mid, dtype=np.int64))
        out_o.append(ids[order])
        out_s.append(vals[order])
    return out_m, out_o, out_s


def _block_top_k(k: int):
    def run(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"movie_id": [], "other_movie_id": [], "similarity": []})
        tags = np.unique(
            np.concatenate([np.concatenate(left["tags"].to_numpy()), np.concatenate(right["tags"].to_numpy())])
        )
        index = {int(t): j for j, t in enumerate(tags)}
        a = _dense(left, index)
        b = _dense(right, index)
        sims = a @ b.T
        left_ids = left["movie_id"].to_numpy(dtype=np.int64)
        right_ids = right["movie_id"].to_numpy(dtype=np.int64)
        m, o, v = _top_k_rows(sims, left_ids, right_ids, k)
        if key[0] != key[1]:
            # The same product serves the other direction of an off-diagonal block pair.
            m2, o2, v2 = _top_k_rows(sims.T, right_ids, left_ids, k)
            m, o, v = m + m2, o + o2, v + v2
        return pd.DataFrame(
            {"movie_id": np.concatenate(m), "other_movie_id": np.concatenate(o), "similarity": np.concatenate(v)}
        )

    return run


def similar_movies(vectors: DataFrame, k: int = 10, n_blocks: int = 1) -> DataFrame:
    """Each movie's ``k`` most similar other movies, ranked 1..k.

    Ties go to the smaller other movie id. ``n_blocks`` splits the movies
    into that many hash blocks; every unordered pair of blocks is one task,
    whose single matrix product serves both directions.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    nb = max(1, int(n_blocks))
    block = F.pmod(F.xxhash64("movie_id"), F.lit(nb)).cast("int")
    cols = ["movie_id", "tags", "vals"]
    # Block b meets blocks b..nb-1 as the left side and blocks 0..b as the right side.
    left = vectors.withColumn("bl", block).withColumn("br", F.explode(F.sequence(F.col("bl"), F.lit(nb - 1))))
    # Fresh column identities for the second side of the self-cogroup.
    right = vectors.toDF(*vectors.columns).withColumn("br", block)
    right = right.withColumn("bl", F.explode(F.sequence(F.lit(0), F.col("br"))))
    fn = _block_top_k(k)
    candidates = (
        left.select("bl", "br", *cols)
        .groupBy("bl", "br")
        .cogroup(right.select("bl", "br", *cols).groupBy("bl", "br"))
        .applyInPandas(lambda key, l, r: fn(key, l[cols], r[cols]), PAIR_SCHEMA)
    )
    # At most n_blocks * k candidates per movie reach this window.
    w = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.asc("other_movie_id"))
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"), "other_movie_id", "similarity")


def blocks_for(n_movies: int, block_size: int = 2000) -> int:
    """Number of hash blocks so that each holds about ``block_size`` movies; four, so ten pairs, at least."""
    return max(4, math.ceil(n_movies / max(1, block_size)))
