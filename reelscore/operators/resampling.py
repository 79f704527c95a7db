"""How far the tag allocation depends on the items that happen to be rated.

The allocation is repeated on many resamples of the items. No resample is ever a
table of its own: each item carries its number of draws in every resample, and
one pass over the items adds up weighted counts, sums and squares per tag and
resample. The passes' results are as large as the curated vocabulary times the
number of resamples, whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.scoring import excess_over

ITEMS_AT_ONCE = 500
# Variance as a share of the mean square below which all drawn scores are equal.
ONE_SCORE = 1e-13


def draws(movie_ids: Sequence[int], resamples: int, seed: int) -> np.ndarray:
    """How often each item is drawn in each resample: the same on every task and rerun.

    The number of times that one of many items is drawn, with replacement and as
    often as there are items, follows a Poisson distribution with mean 1.
    """
    rows = [np.random.Generator(np.random.Philox(key=[seed, int(i) % (1 << 64)])).poisson(1.0, resamples) for i in movie_ids]
    return np.array(rows, "float64").reshape(-1, resamples)


def resampled_reliability(scored: DataFrame, tag_ids: Sequence[int], resamples: int, seed: int) -> DataFrame:
    """(tag_id, resample, reliability) wherever a tag has one.

    ``scored`` has movie_id, score (not null) and ``ids``, the item's relevant tags;
    a tag that is listed twice counts twice. ``tag_ids`` is the curated vocabulary.
    """
    place = {tag: i for i, tag in enumerate(tag_ids)}
    sums = "tag_id long, sums array<double>"

    def add_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(place), 3 * resamples))
        for batch in batches:
            for at in range(0, batch.num_rows, ITEMS_AT_ONCE):
                ids, score, tags = (c.to_pylist() for c in batch.slice(at, ITEMS_AT_ONCE).columns)
                has = np.zeros((len(place), len(ids)))
                np.add.at(has, ([place[t] for own in tags for t in own], np.repeat(np.arange(len(ids)), [len(own) for own in tags])), 1)
                drawn, score = draws(ids, resamples, seed), np.array(score)[:, None]
                total += has @ np.hstack([drawn, drawn * score, drawn * score**2])
        seen = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_pydict({"tag_id": pa.array([tag_ids[i] for i in seen], pa.int64()), "sums": pa.array(list(total[seen]), pa.list_(pa.float64()))})

    def add_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for tag, own in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[tag] = total.get(tag, 0) + own.values.to_numpy()
        for tag, own in total.items():
            n, one, two = own.reshape(3, resamples)
            mean, square = one / np.maximum(n, 1), two / np.maximum(n, 1)
            variance = square - mean**2
            varied = np.flatnonzero(variance > ONE_SCORE * square)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(varied), tag)), pa.array(varied.astype("int32")), pa.array(mean[varied] / np.sqrt(variance[varied]))],
                names=["tag_id", "resample", "reliability"],
            )

    per_task = scored.select("movie_id", "score", "ids").mapInArrow(add_items, sums)
    return per_task.repartition("tag_id").mapInArrow(add_tasks, "tag_id long, resample int, reliability double")


def share_ranges(reliability: DataFrame, threshold: float, resamples: int, tail: float = 0.05) -> DataFrame:
    """Per tag: the fraction of resamples that keep it, and the range of its share of 100.

    The range leaves out ``tail`` of the resamples at either end; a tag's share is 0
    where it isn't kept. Tags that no resample keeps have no row. Columns: tag_id,
    kept_share, low, high.
    """
    kept = reliability.where(F.col("reliability") >= F.lit(float(threshold))).withColumn("excess", excess_over("reliability", threshold))
    # At most one row per curated tag reaches each window.
    total = F.sum("excess").over(Window.partitionBy("resample"))
    shares = kept.withColumn("share", F.coalesce(F.try_divide(F.col("excess"), total), F.lit(0.0)) * F.lit(100.0))
    listed = shares.groupBy("tag_id").agg(F.sort_array(F.collect_list("share")).alias("shares"))  # one per resample at most
    every = F.concat(F.array_repeat(F.lit(0.0), F.lit(resamples) - F.size("shares")), F.col("shares"))
    at = lambda part: F.element_at("every", F.lit(max(1, int(np.ceil(part * resamples)))))
    return listed.withColumn("every", every).select(
        "tag_id", (F.size("shares") / F.lit(resamples)).alias("kept_share"), at(tail).alias("low"), at(1 - tail).alias("high")
    )
