"""Which movies the same users like, counted exactly for every two movies.

A user with n likes supports n * (n - 1) / 2 pairs of movies, far too many rows
for users with thousands of likes. Movies are therefore put into blocks, and
each pair of blocks is counted on its own: one row for each user with likes in
both blocks streams by and adds to a matrix with one cell per two movies. A task
holds one such matrix, and only every movie's best partners leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.operators.similarity import blocks_for

# Users with more pairs than this in two blocks are added as a whole submatrix.
WIDE = 10_000
CELLS_AT_ONCE = 2_000_000
RESULT = ["movie_id", "other_movie_id", "n_common", "similarity"]


class BlockPair:
    """Counts of users who like both of two movies, for the movies of two blocks (or within one)."""

    def __init__(self, low: int, high: int, width: int) -> None:
        self.key = low, high
        self.common = np.zeros((width, width), "int32")
        self.movies = np.zeros((2, width), "int64")
        self.likes = np.zeros((2, width), "int64")

    def add(self, size: np.ndarray, place: np.ndarray) -> None:
        """Add users by the number of their likes and these likes' places, sorted; those of the second block follow the first's."""
        start = np.cumsum(size) - size
        if self.key[0] == self.key[1]:
            n_first, second, n_second = size, start, size
        else:
            n_first = np.add.reduceat(place < len(self.common), start)
            second, n_second = start + n_first, size - n_first
            place = place % len(self.common)
        wide = n_first * n_second > WIDE
        for g in np.flatnonzero(wide):
            own, other = place[start[g] : start[g] + n_first[g]], place[second[g] : second[g] + n_second[g]]
            self.common[np.ix_(own, other)] += 1
        n_first = np.where(wide, 0, n_first)
        part = np.cumsum(n_first * n_second) // CELLS_AT_ONCE
        for users in np.split(np.arange(len(size)), np.flatnonzero(np.diff(part)) + 1):
            self.add_cells(place, start[users], n_first[users], second[users], n_second[users])

    def add_cells(self, place: np.ndarray, start: np.ndarray, n_first: np.ndarray, second: np.ndarray, n_second: np.ndarray) -> None:
        """Count each user's first likes beside each of their second ones."""
        group = np.repeat(np.arange(len(start)), n_first)
        own = np.arange(len(group)) - np.repeat(np.cumsum(n_first) - n_first, n_first) + start[group]
        times = n_second[group]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        cells = np.repeat(place[own], times) * len(self.common) + place[np.repeat(second[group], times) + nth]
        np.add.at(self.common.reshape(-1), cells, 1)

    def best(self, k: int, min_common: int) -> Iterator[pa.RecordBatch]:
        """Each movie's ``k`` most similar partners here, ties by smaller id."""
        same = self.key[0] == self.key[1]
        if same:
            self.movies[1], self.likes[1] = self.movies[0], self.likes[0]
            np.fill_diagonal(self.common, 0)
        for common, a, b in [(self.common, 0, 1)] if same else [(self.common, 0, 1), (self.common.T, 1, 0)]:
            found = []
            for i in np.flatnonzero((common >= min_common).any(1)):
                others = np.flatnonzero(common[i] >= min_common)
                both = common[i, others].astype("int64")
                similarity = both / (self.likes[a, i] + self.likes[b, others] - both)
                first = np.lexsort((self.movies[b, others], -similarity))[:k]
                found.append((np.full(len(first), self.movies[a, i]), self.movies[b, others[first]], both[first], similarity[first]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=RESULT)


def liked_together(likes: DataFrame, k: int = 10, min_common: int = 5, block_size: int = 8000) -> DataFrame:
    """Each movie's ``k`` most similar others by the users who like them.

    ``likes`` has each (user_id, movie_id) once. Similarity is the number of users
    who like both movies over that of users who like one at least; pairs with fewer
    than ``min_common`` users in common are left out, ties go to the smaller id.
    Smaller blocks make more and smaller tasks, and send each like to more of them,
    though never to blocks in which its user likes nothing.
    """
    if k < 1 or min_common < 1:
        raise ValueError("k and min_common must be at least 1")
    counted = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_likes")).where(F.col("n_likes") >= min_common)
    n_blocks = blocks_for(counted.count(), block_size)
    block = F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks)).cast("int")
    movies = counted.withColumn("block", block).withColumn(
        "place", F.row_number().over(Window.partitionBy("block").orderBy("movie_id")) - 1  # about block_size rows each
    )
    width = movies.agg(F.coalesce(F.max("place"), F.lit(0)) + 1).first()[0]
    in_block = likes.join(movies, "movie_id").groupBy("user_id", "block").agg(F.sort_array(F.collect_list("place")).alias("places"))
    by_user = in_block.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("block", "places"))).alias("own"))
    firsts = by_user.select("own", F.posexplode("own").alias("nth", "first"))
    both = firsts.select("first", F.explode(F.slice("own", F.col("nth") + 1, F.size("own"))).alias("second"))
    same = F.col("first.block") == F.col("second.block")
    behind = F.transform("second.places", lambda place: place + F.lit(width))
    users = both.where(~same | (F.size("first.places") > 1)).select(
        F.col("first.block").alias("low"),
        F.col("second.block").alias("high"),
        F.lit(None).cast("long").alias("movie_id"),
        F.lit(None).cast("long").alias("n_likes"),
        F.when(same, F.col("first.places")).otherwise(F.concat("first.places", behind)).alias("places"),
    )
    # What each pair of blocks must know of its movies.
    known = movies.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).select(
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "movie_id",
        "n_likes",
        F.array(F.col("place") + F.when(F.col("block") > F.col("other"), F.lit(width)).otherwise(F.lit(0))).alias("places"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = None
        for batch in batches:
            low, high = (batch.column(i).to_numpy() for i in (0, 1))
            starts = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])]) if len(low) else []
            for start, end in zip(starts, [*starts[1:], len(low)]):
                key = int(low[start]), int(high[start])
                if pair is None or pair.key != key:
                    if pair is not None:
                        yield from pair.best(k, min_common)
                    pair = BlockPair(*key, width)
                rows = batch.slice(start, end - start)
                of_movie = pa.compute.is_valid(rows.column(2))
                about, likes_of = rows.filter(of_movie), rows.filter(pa.compute.invert(of_movie)).column(4)
                side, place = np.divmod(about.column(4).flatten().to_numpy(), width)
                pair.movies[side, place], pair.likes[side, place] = about.column(2).to_numpy(), about.column(3).to_numpy()
                if len(likes_of):
                    pair.add(pa.compute.list_value_length(likes_of).to_numpy().astype("int64"), likes_of.flatten().to_numpy().astype("int64"))
        if pair is not None:
            yield from pair.best(k, min_common)

    candidates = (
        # Small inputs would else be put into one task, however long it counts.
        users.unionByName(known)
        .repartition(n_blocks * (n_blocks + 1) // 2, "low", "high")
        .sortWithinPartitions("low", "high")
        .mapInArrow(count, "movie_id long, other_movie_id long, n_common long, similarity double")
    )
    # At most k candidates per movie and block reach the window.
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "other_movie_id")
    ranked = candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("movie_id", "rank", "other_movie_id", "n_common", "similarity")
