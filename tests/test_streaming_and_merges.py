"""Streaming restarts, merge split invariance, sampling and sketch error bounds.

The input files of the streaming cases are written by the tests from the
test tables (or from rows made up here), split into several files so that a
run can stop between micro-batches.
"""

from __future__ import annotations

import math
import os
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from reelscore.operators.profiling import sample_rows
from reelscore.plans import distributions, inputs
from reelscore.plans.merges import incremental_item_stats
from reelscore.sources import keyed
from reelscore.sources.keyed import merge_batch, newest_by_key, read_keyed
from reelscore.sources.tables import read_raw
from reelscore.streaming import jobs


def _copy_in_parts(spark, src_folder: str, name: str, dst_folder: str, parts: int) -> None:
    """Write raw table ``name`` as ``parts`` files named ``name-k.parquet`` in file order."""
    df = read_raw(spark, src_folder, name).withColumn("_i", F.monotonically_increasing_id())
    rows = df.orderBy("_i").drop("_i").collect()
    step = math.ceil(len(rows) / parts)
    for k in range(parts):
        chunk = rows[k * step : (k + 1) * step]
        tmp = os.path.join(tempfile.mkdtemp(prefix="part-"), "w")
        spark.createDataFrame(chunk, read_raw(spark, src_folder, name).schema).coalesce(1).write.parquet(tmp)
        produced = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        shutil.move(os.path.join(tmp, produced), os.path.join(dst_folder, f"{name}-{k}.parquet"))


@pytest.fixture(scope="module")
def parted(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for name in ("ratings", "user_tags", "movie_counters"):
        _copy_in_parts(spark, sf0001, name, folder, 4)
    for name in ("movies", "genome_tags", "genome_scores"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_ingest_restarts_without_loss_or_repeats(spark, sf0001, parted):
    spark.conf.set("spark.reelscore.output.dir", tempfile.mkdtemp(prefix="stream-out-"))
    # A first run limited to one new file per trigger is stopped after its
    # first micro-batch; the rerun continues from the checkpoint.
    table, checkpoint = jobs._locations(spark, parted, "ratings")
    from reelscore.operators import cleaning
    from reelscore.streaming.sources import read_stream

    q = (
        cleaning.clean_ratings(read_stream(spark, parted, "ratings", 1))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="2 seconds")
        .start(table)
    )
    import time

    deadline = time.time() + 120
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in q.recentProgress):
        time.sleep(0.2)
    q.stop()
    partial = spark.read.parquet(table).count()
    full = jobs.stream_ingest_ratings(spark, parted)
    expected = inputs.valid_ratings(spark, sf0001)
    cols = ["user_id", "movie_id", "rating", "ts"]
    assert 0 < partial < expected.count()
    assert _rows(full, cols) == _rows(expected, cols)
    again = jobs.stream_ingest_ratings(spark, parted)
    assert _rows(again, cols) == _rows(expected, cols)


def test_stream_rollups_equal_batch_results(spark, sf0001, parted):
    spark.conf.set("spark.reelscore.output.dir", tempfile.mkdtemp(prefix="stream-out-"))
    from reelscore.plans import hotness, profiling

    got = {r.year: r.n_tags for r in jobs.stream_yearly_tag_counts(spark, parted).collect()}
    want = {r.year: r.n_tags for r in profiling.yearly_tag_counts(spark, sf0001).collect()}
    assert got == want
    stats = {r.movie_id: (r.n_ratings, r.avg_rating) for r in jobs.stream_item_stats(spark, parted).collect()}
    batch = {r.movie_id: (r.n_ratings, r.avg_rating) for r in inputs.raw_item_stats(spark, sf0001).collect()}
    assert stats.keys() == batch.keys()
    for k, (n, avg) in batch.items():
        assert stats[k][0] == n and math.isclose(stats[k][1], avg, rel_tol=1e-9)
    hot = {r.movie_id: (r.snapshot_at, r.weighted_count, r.hotness) for r in jobs.stream_engagement_hotness(spark, parted).collect()}
    want_hot = {r.movie_id: (r.snapshot_at, r.weighted_count, r.hotness) for r in hotness.engagement_hotness(spark, sf0001).collect()}
    assert hot == want_hot


def test_watermarked_counts_never_exceed_true_counts(spark, sf0001, parted):
    spark.conf.set("spark.reelscore.output.dir", tempfile.mkdtemp(prefix="stream-out-"))
    from reelscore.plans import profiling

    # One file per micro-batch: every file spans all years (the file is ordered
    # by user), so after the first batch the watermark makes older months late.
    got = {
        r.period: r.n_ratings
        for r in jobs.stream_monthly_ratings_watermarked(spark, parted, max_files_per_trigger=1).collect()
    }
    true = {r.period: r.n_ratings for r in profiling.ratings_over_time(spark, sf0001).collect()}
    assert got and set(got) <= set(true)
    assert all(got[p] <= true[p] for p in got)
    assert sum(got.values()) < sum(true.values())


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_watermarked_counts_of_ordered_files_are_whole(spark, scratch_dir, files_per_batch):
    spark.conf.set("spark.reelscore.output.dir", tempfile.mkdtemp(prefix="stream-out-"))
    for i in range(4):  # one quarter of 2010 a file, in order
        start = 1262304000 + i * 90 * 86400
        rows = spark.range(180).selectExpr("id AS user_id", "1L AS movie_id", "4.0D AS rating", f"{start} + id * 43200 AS epoch")
        rows.coalesce(1).write.parquet(os.path.join(scratch_dir, "w", str(i)))
        (part,) = [f for f in os.listdir(os.path.join(scratch_dir, "w", str(i))) if f.endswith(".parquet")]
        target = os.path.join(scratch_dir, f"ratings-{i}.parquet")
        shutil.copy(os.path.join(scratch_dir, "w", str(i), part), target)
        os.utime(target, (start, start))
    got = jobs.stream_monthly_ratings_watermarked(spark, scratch_dir, max_files_per_trigger=files_per_batch)
    counts = [r.n_ratings for r in got.collect()]
    assert len(counts) == 12 and sum(counts) == 720 and counts[:2] == [62, 56]


def _assert_same_stats(got, want):
    got, want = ({r.movie_id: r for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g.n_ratings == w.n_ratings
        for c in ("avg_rating", "sd_rating", "cv"):
            if w[c] is None:
                assert g[c] is None
            else:
                assert math.isclose(g[c], w[c], rel_tol=1e-9, abs_tol=1e-12), (k, c)


def test_incremental_stats_read_new_files_only(spark, sf0001, scratch_dir):
    from reelscore.operators import items

    _copy_in_parts(spark, sf0001, "ratings", scratch_dir, 2)
    shutil.copy(os.path.join(sf0001, "movies.parquet"), scratch_dir)
    second, aside = os.path.join(scratch_dir, "ratings-1.parquet"), os.path.join(tempfile.mkdtemp(), "later.parquet")
    shutil.move(second, aside)
    first_run = incremental_item_stats(spark, scratch_dir).collect()
    assert first_run == incremental_item_stats(spark, scratch_dir).collect()
    shutil.move(aside, second)
    want = items.item_stats_decayed(inputs.valid_ratings(spark, sf0001), inputs.catalogue(spark, sf0001))
    _assert_same_stats(incremental_item_stats(spark, scratch_dir), want)


def test_a_stopped_merge_loses_nothing(spark, scratch_dir, monkeypatch):
    reduce = newest_by_key("k")
    rows = lambda *pairs: spark.createDataFrame(pairs, "k int, v int")
    read = lambda: {r.k: r.v for r in read_keyed(spark, scratch_dir, "k int, v int", reduce).collect()}
    merge_batch(spark, scratch_dir, rows((1, 1), (2, 1)), reduce, 0)
    merge_batch(spark, scratch_dir, rows((2, 2), (3, 2)), reduce, 1)
    os.remove(os.path.join(scratch_dir, "batch=1", "_SUCCESS"))  # as if stopped during the commit
    assert read() == {1: 1, 2: 1}
    merge_batch(spark, scratch_dir, rows((2, 2), (3, 2)), reduce, 1)
    merge_batch(spark, scratch_dir, rows((2, 9)), reduce, 1)  # merged before: left alone
    assert read() == {1: 1, 2: 2, 3: 2}
    monkeypatch.setattr(keyed, "SNAPSHOT_EVERY", 2)
    for i in range(2, 7):
        merge_batch(spark, scratch_dir, rows((2, i), (i + 10, i)), reduce)
        assert read() == {1: 1, 2: i, 3: 2, **{j + 10: j for j in range(2, i + 1)}}
    assert keyed.committed(spark, scratch_dir, "snapshot")


def test_sample_is_a_seeded_bounded_submultiset(spark, sf001):
    valid = inputs.valid_ratings(spark, sf001)
    n = valid.count()
    cols = ["user_id", "movie_id", "rating", "ts"]
    uncapped = sample_rows(valid, 0.5, None, 7)
    b = uncapped.count()
    assert abs(b - 0.5 * n) <= 4 * math.sqrt(n * 0.25)
    capped = sample_rows(valid, 0.5, 10000, 7)
    rows = _rows(capped, cols)
    assert sum(rows.values()) == min(10000, b)
    all_rows = _rows(valid, cols)
    assert all(all_rows[k] >= v for k, v in rows.items())
    assert rows == _rows(sample_rows(valid, 0.5, 10000, 7), cols)


def test_sketches_within_bounds(spark, odd):
    valid = inputs.valid_ratings(spark, odd)
    exact = {r.movie_id: r.u for r in valid.groupBy("movie_id").agg(F.count_distinct("user_id").alias("u")).collect()}
    for rsd in (None, 0.01):
        approx = {
            r.movie_id: r.approx_users for r in distributions.approx_distinct_raters(spark, odd, rsd).collect()
        }
        assert approx.keys() == exact.keys()
        assert all(abs(approx[k] - v) <= 0.05 * v + 2 for k, v in exact.items())
    from reelscore.functions.time import month_start

    months = valid.groupBy(month_start("ts").alias("period")).agg(F.count_distinct("user_id").alias("u"))
    exact_months = {r.period: r.u for r in months.collect()}
    approx_months = {r.period: r.approx_users for r in distributions.approx_monthly_active_users(spark, odd).collect()}
    assert approx_months.keys() == exact_months.keys()
    assert all(abs(approx_months[k] - v) <= 0.05 * v + 2 for k, v in exact_months.items())
    counts = {r.movie_id: r.c for r in valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(counts.values())
    heavy = {r.movie_id: r.est_count for r in distributions.approx_heavy_movies(spark, odd).collect()}
    assert {k for k, c in counts.items() if c >= 0.001 * total} <= set(heavy)
    assert all(counts[k] >= 0.0005 * total for k in heavy)
    values = sorted(r.n_ratings for r in inputs.raw_item_stats(spark, odd).collect())
    for row in distributions.approx_rating_count_quartiles(spark, odd).collect():
        below = sum(v < row.value for v in values) / len(values)
        at_or_below = sum(v <= row.value for v in values) / len(values)
        assert below <= row.p + 0.01 and at_or_below >= row.p - 0.01
