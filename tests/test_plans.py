"""Plan properties: work stays in the JVM, scans are pruned, results ignore partitioning."""

from __future__ import annotations

import pytest

from reelscore.plans import distributions, genres, hotness, profiling, scoring
from tests.compare import assert_same_rows

JVM_ONLY = [
    scoring.tag_allocation_reliable,
    scoring.tag_rank_shift,
    genres.category_allocation,
    genres.category_mean_vs_items,
    distributions.hist_ratings,
    distributions.rating_density,
    distributions.rating_count_box_stats,
    hotness.movie_scorecard,
    profiling.user_rating_frequency,
]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_ratings_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(scoring.tag_allocation_reliable(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "epoch" in line]
    assert scans
    for line in scans:
        assert "user_id" not in line.split("ReadSchema:")[1]
        assert "GreaterThan(epoch,0)" in line and "IsNotNull(movie_id)" in line
    relevance = [line for line in plan.splitlines() if "FileScan parquet" in line and "relevance" in line]
    assert relevance and all("GreaterThan(relevance,0.5)" in line for line in relevance)


@pytest.mark.parametrize(
    "job",
    [scoring.tag_reliability, genres.category_allocation_normalised, distributions.hist_equal_width],
    ids=lambda j: j.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = job(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(many, one, context=job.__name__)
