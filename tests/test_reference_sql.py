"""Every job with reference SQL returns the rows that SQL computes in DuckDB."""

from __future__ import annotations

import pytest

from reelscore.plans import distributions, genres, hotness, ingest, investment, merges, profiling, scoring, similarity
from reelscore.plans.reference_sql import reference_sql
from reelscore.streaming import jobs as streaming
from tests.compare import assert_same_rows, duck_views

JOBS = {
    **{name: getattr(ingest, name) for name in (
        "ingest_ratings", "ingest_user_tags", "ingest_movies", "load_tag_dictionary", "ingest_genome_scores",
        "ingest_all_tables", "rejected_ratings", "rejected_user_tags", "rejected_movies", "unmatched_ratings",
        "tag_dictionary_conflicts")},
    **{name: getattr(scoring, name) for name in (
        "item_rating_stats", "decayed_ratings", "item_stats_decayed", "item_popularity_scores",
        "top_movies_by_score", "support_filtered_stats", "decay_effect_per_movie", "tag_item_scores",
        "tag_ranking_raw", "tag_ranking_decayed", "tag_reliability", "tag_allocation_reliable",
        "tag_allocation_mean", "relevance_threshold_sweep", "allocation_threshold_sweep", "tag_rank_shift",
        "tag_mean_vs_items", "allocation_report")},
    **{name: getattr(genres, name) for name in (
        "category_members", "category_member_ids", "category_allocation", "category_allocation_normalised",
        "category_totals", "category_mean_vs_items", "write_category_members", "read_category_slice",
        "genre_rank_shift")},
    **{name: getattr(profiling, name) for name in (
        "earliest_rating_time", "yearly_tag_counts", "yearly_rating_counts", "ratings_over_time",
        "first_ratings_by_time", "movie_rating_frequency", "user_rating_frequency", "title_word_counts",
        "user_tag_frequency", "user_tag_trends")},
    **{name: getattr(distributions, name) for name in (
        "hist_rating_counts", "hist_avg_ratings", "hist_ratings", "hist_popularity_scores",
        "mean_rating_by_count_bin", "hist_equal_width", "rating_density", "rating_count_box_stats",
        "rating_vs_count", "rating_count_densities")},
    **{name: getattr(hotness, name) for name in (
        "rating_hotness", "movie_hotness", "engagement_hotness", "movie_scorecard")},
    **{name: getattr(investment, name) for name in ("movie_allocation", "allocation_backtest")},
    "similar_movies_genome": similarity.similar_movies_genome,
    "movies_liked_together": similarity.movies_liked_together,
    **{name: getattr(merges, name) for name in (
        "upsert_latest_ratings", "upsert_counter_snapshots", "incremental_item_stats")},
    **{name: getattr(streaming, name) for name in (
        "stream_ingest_ratings", "stream_item_stats", "stream_yearly_tag_counts", "stream_engagement_hotness")},
}

# Jobs whose row order is part of the result.
ORDERED = {"first_ratings_by_time", "top_movies_by_score", "rating_vs_count", "ratings_over_time"}

# Jobs compared by a test of their own (ties within a tolerance may reorder).
OWN_TEST = {"similar_movies_genome"}

SQL = reference_sql()


def test_every_reference_sql_has_a_job():
    assert set(SQL) <= set(JOBS), sorted(set(SQL) - set(JOBS))


@pytest.mark.parametrize("name", sorted(set(SQL) - OWN_TEST))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    got = JOBS[name](spark, folder)
    expected = duck_views(folder).execute(SQL[name]).fetchall()
    rows = got.collect()
    assert [f.name for f in got.schema.fields], name
    assert_same_rows(rows, expected, ordered=name in ORDERED, context=f"{name}@{tables}")
