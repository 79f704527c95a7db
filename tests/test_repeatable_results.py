"""Results that must not depend on partitioning, earlier runs or empty input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from reelscore.operators.profiling import sample_rows
from reelscore.plans import merges
from reelscore.plans.hotness import engagement_hotness
from reelscore.streaming.jobs import stream_engagement_hotness, stream_item_stats


def test_a_sample_is_the_same_under_any_partitioning(spark):
    rows = spark.range(5000).withColumn("v", F.col("id") % 7)
    a, b = ({r.id for r in sample_rows(rows.repartition(n), 0.4, 900, 3).collect()} for n in (2, 9))
    assert a == b and len(a) == 900
    assert a != {r.id for r in sample_rows(rows, 0.4, 900, 4).collect()}


def test_streamed_hotness_follows_as_of(spark, sf0001):
    key = lambda df: {r.movie_id: round(r.hotness, 9) for r in df.collect() if r.hotness is not None}
    for as_of in ("2018-09-26 07:59:09", "2018-12-01 00:00:00"):
        assert key(stream_engagement_hotness(spark, sf0001, as_of)) == key(engagement_hotness(spark, sf0001, as_of))


def test_merges_of_no_rows_give_empty_tables(spark, sf0001, scratch_dir):
    for name in ("ratings", "movies", "movie_counters"):
        table = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        table.limit(0).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    for job in (merges.upsert_latest_ratings, merges.upsert_counter_snapshots, merges.incremental_item_stats, stream_item_stats):
        assert job(spark, scratch_dir).count() == 0
