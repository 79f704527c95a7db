"""Movie allocations, their backtest and their confidence on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscore.operators import investment, resampling
from reelscore.plans.investment import allocation_backtest, movie_allocation, tag_allocation_confidence
from reelscore.plans.scoring import tag_allocation_reliable

STATS = "movie_id long, title string, avg_rating double, n_ratings long"
RELEVANCE = "movie_id long, tag_id long, relevance double"


def test_shares_are_divided_by_score_and_copies_count_once(spark):
    stats = spark.createDataFrame(
        [(1, "a", 3.0, 3), (2, "b", 4.0, 3), (3, "c", 5.0, 3), (4, "once", 5.0, 1), (5, "never", None, 0)], STATS
    )
    rows = [(m, 7, 0.9) for m in (1, 2, 4, 5)] + [(m, 8, 0.8) for m in (1, 2, 3)] * 2 + [(3, 9, 0.9), (2, 9, 0.5)]
    got = investment.allocate_items(stats, spark.createDataFrame(rows, RELEVANCE), threshold=1.0).collect()
    log = np.log(3)
    seven, eight = np.array([3 * log, 4 * log, 0.0]), np.array([3, 4, 5]) * log
    excess = [seven.mean() / seven.std() - 1, eight.mean() / eight.std() - 1]
    part = [100 * x / sum(excess) for x in excess]
    want = {1: part[0] * 3 / 7 + part[1] * 3 / 12, 2: part[0] * 4 / 7 + part[1] * 4 / 12, 3: part[1] * 5 / 12}
    assert {r.movie_id: r.allocation for r in got} == pytest.approx(want)
    assert {r.movie_id: r.n_tags for r in got} == {1: 2, 2: 2, 3: 1}


def test_allocation_is_whole_and_later_ratings_leave_earlier_picks_alone(spark, sf001, scratch_dir):
    whole = movie_allocation(spark, sf001)
    assert whole.agg(F.sum("allocation")).first()[0] == pytest.approx(100)
    for name in ("movies", "genome_scores", "genome_tags"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    early = spark.read.parquet(f"{sf001}/ratings.parquet").where(F.col("epoch") < 1420070400)  # before 2015
    early.write.parquet(f"{scratch_dir}/ratings.parquet")
    full = {r.year: r for r in allocation_backtest(spark, sf001).collect()}
    cut = {r.year: r for r in allocation_backtest(spark, scratch_dir).collect()}
    assert cut and set(cut) == {y for y in full if y < 2014}
    assert all(tuple(cut[y]) == pytest.approx(tuple(full[y])) for y in cut)


def test_resampled_ranges_match_explicit_resamples(spark):
    rng = np.random.default_rng(5)
    scores = rng.normal(10, [[1.5], [3.0], [4.5]], (3, 40)).ravel()
    tags = [[t, 3] if i % 9 == 0 else [t] for t in range(3) for i in range(40)]
    rows = [(i, float(s), own) for i, (s, own) in enumerate(zip(scores, tags))]
    scored = spark.createDataFrame(rows, "movie_id long, score double, ids array<long>").repartition(5)
    found = resampling.share_ranges(resampling.resampled_reliability(scored, range(4), 1000, 1), 2.5, 1000)
    got = {r.tag_id: r for r in found.collect()}
    shares = np.zeros((4000, 4))
    member = np.array([[t in own for t in range(4)] for own in tags])
    for r in range(4000):
        drawn = rng.integers(0, len(rows), len(rows))
        for t in range(4):
            own = scores[drawn][member[drawn, t]]
            ratio = own.mean() / own.std() if len(set(own)) > 1 else 0
            shares[r, t] = max(0, ratio - 2.5)
    shares = 100 * shares / shares.sum(1, keepdims=True)
    for t in range(4):
        assert got[t].kept_share == pytest.approx((shares[:, t] > 0).mean(), abs=0.05)
        assert (shares[:, t] < got[t].low).mean() <= 0.08 and (shares[:, t] <= got[t].low).mean() >= 0.02
        assert 0.92 <= (shares[:, t] <= got[t].high).mean() and (shares[:, t] < got[t].high).mean() <= 0.98


def test_one_distinct_score_is_no_spread(spark):
    rows = [(i, 7.3 if i % 2 else 0.1, [i % 2]) for i in range(8)]
    scored = spark.createDataFrame(rows, "movie_id long, score double, ids array<long>")
    assert resampling.resampled_reliability(scored, [0, 1], 200, 1).count() == 0


def test_confidence_has_one_row_per_allocated_tag(spark, sf001):
    got = {r.tag_id: r for r in tag_allocation_confidence(spark, sf001, resamples=200).collect()}
    want = {r.tag_id: r.allocation for r in tag_allocation_reliable(spark, sf001).collect()}
    assert {i: r.allocation for i, r in got.items()} == pytest.approx(want)
    assert all(0 <= r.low <= r.high <= 100 and 0 <= r.kept_share <= 1 for r in got.values())
