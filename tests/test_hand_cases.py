"""Small hand-built tables with known results, covering the boundary cases.

All rows below are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from reelscore.operators import categories, cleaning, hotness, items, tags
from reelscore.operators.allocation import share_of_total
from reelscore.operators.profiling import sample_rows
from reelscore.schemas import RAW_GENOME_SCORES, RAW_MOVIES, RAW_RATINGS, RAW_USER_TAGS


@pytest.fixture(scope="module")
def movies(spark):
    rows = [
        (1, "Alpha (1995)", "Action|Comedy"),
        (2, "Long Road, The (1999)", "Drama"),
        (3, "No Year", "(no genres listed)"),
        (4, "Twice (1984) (2001)", "Action|Drama|IMAX"),
        (5, "(2010)", "Comedy"),
        (6, "Unrated (2005)", "Western"),
        (7, None, "Drama"),
        (8, "Empty Genres (2000)", ""),
        (9, "Span (2004–2007)", "Comedy|comedy| Drama|Comedy"),
    ]
    return cleaning.clean_items(spark.createDataFrame(rows, RAW_MOVIES))


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [
        (1, 1, 4.0, 1514764800),
        (2, 1, 3.0, 1483228800),
        (3, 1, 5.0, 1420070400),
        (1, 2, 2.0, 1537948749),
        (2, 2, 4.0, 1536739149),
        (1, 3, 5.0, 1514764800),
        (1, 4, 3.0, 1483228800),
        (2, 4, 1.0, 1514764799),
        (3, 99, 4.5, 1514764800),
        (4, 1, 2.5, 0),
        (5, None, 3.0, 1514764800),
        (5, 1, None, 1514764800),
        (5, 1, 3.0, None),
        (5, 1, 3.0, -5),
    ]
    return cleaning.clean_ratings(spark.createDataFrame(rows, RAW_RATINGS))


def _by_id(rows, key="movie_id"):
    return {r[key]: r for r in rows}


def test_clean_items(movies):
    got = _by_id(movies.collect())
    assert set(got) == {1, 2, 3, 4, 6, 9}
    assert (got[1].title, got[1].release_year) == ("Alpha", 1995)
    assert (got[2].title, got[2].release_year) == ("Long Road, The", 1999)
    assert (got[3].title, got[3].release_year) == ("No Year", None)
    assert (got[4].title, got[4].release_year) == ("Twice", 1984)
    assert got[4].categories == ["Action", "Drama", "IMAX"]
    assert (got[9].title, got[9].release_year) == ("Span (2004–2007)", None)
    assert got[9].categories == ["Comedy", "comedy", " Drama", "Comedy"]


def test_clean_ratings_drops_bad_rows(ratings):
    rows = ratings.collect()
    assert len(rows) == 9
    ts = {(r.user_id, r.movie_id): r.ts for r in rows}
    # The last second of 2017 stays in 2017 whatever the session zone.
    assert ts[(2, 4)].year == 2017 and ts[(2, 4)].month == 12 and ts[(2, 4)].second == 59


def test_decayed_statistics(ratings, movies):
    stats = _by_id(items.item_stats_decayed(ratings, movies, 2018).collect())
    assert set(stats) == {1, 2, 3, 4}
    expected = {
        1: (3, 2.25, 1.241639, 0.551839),
        2: (2, 3.0, 1.0, 0.333333),
        3: (1, 5.0, 0.0, 0.0),
        4: (2, 1.0, 0.5, 0.5),
    }
    for mid, (n, mean, sd, cv) in expected.items():
        r = stats[mid]
        assert r.n_ratings == n
        assert math.isclose(r.avg_rating, mean, abs_tol=1e-6)
        assert math.isclose(r.sd_rating, sd, abs_tol=1e-6)
        assert math.isclose(r.cv, cv, abs_tol=1e-6)
    raw = _by_id(items.item_stats(ratings, movies).collect())
    assert {k: (v.n_ratings, v.avg_rating) for k, v in raw.items()} == {
        1: (3, 4.0), 2: (2, 3.0), 3: (1, 5.0), 4: (2, 2.0)
    }


def test_ratings_after_anchor_have_no_decayed_value(spark, movies):
    rows = [(1, 1, 4.0, 1546300800), (2, 1, 2.0, 1577836799)]  # both in 2019
    stats = items.item_stats_decayed(cleaning.clean_ratings(spark.createDataFrame(rows, RAW_RATINGS)), movies, 2018)
    (r,) = stats.collect()
    assert (r.n_ratings, r.avg_rating, r.sd_rating, r.cv) == (0, None, None, None)


def test_tag_reliability_and_allocation(spark, ratings, movies):
    rel_rows = [
        (1, 10, 0.9), (2, 10, 0.6), (3, 10, 0.5), (1, 20, 0.8), (4, 20, 0.7),
        (2, 30, 0.95), (1, 40, 0.51), (3, 40, 0.9),
    ]
    scores = spark.createDataFrame(rel_rows, RAW_GENOME_SCORES)
    dictionary = spark.createDataFrame([(10, "a"), (20, "b"), (30, "c"), (40, "d")], "tag_id long, tag_name string")
    labelled = cleaning.label_relevance(scores, dictionary)
    stats = items.item_stats_decayed(ratings, movies, 2018)
    pairs = tags.pair_scores(labelled, stats, 0.5)
    rel = _by_id(tags.tag_reliability(pairs, dictionary).collect(), "tag_id")
    assert math.isclose(rel[10].mean_score, 2.275660, abs_tol=1e-6)
    assert math.isclose(rel[10].reliability, 11.597606, abs_tol=1e-6)
    assert math.isclose(rel[20].sd_score, 0.889365, abs_tol=1e-6)
    assert rel[30].sd_score == 0.0 and rel[30].reliability is None
    assert math.isclose(rel[40].reliability, 1.0, abs_tol=1e-9)
    alloc = tags.allocate_tags_reliable(pairs, dictionary, 1.5).collect()
    assert [r.tag_id for r in alloc] == [10, 20]
    assert math.isclose(alloc[0].excess, 673.173705, abs_tol=1e-6)
    assert math.isclose(alloc[0].allocation, 97.307762, abs_tol=1e-6)
    assert math.isclose(alloc[1].allocation, 2.692238, abs_tol=1e-6)
    assert tags.allocate_tags_reliable(pairs, dictionary, 100.0).count() == 0


def test_popularity_goldens(spark):
    df = spark.createDataFrame(
        [(2.907754010695187, 374), (2.810185185185185, 432), (3.652908677283068, 12308), (5.0, 1)],
        "avg_rating double, n_ratings long",
    )
    got = [r.score for r in items.with_popularity(df).collect()]
    for value, want in zip(got, [17.22627855531632, 17.053399685482294, 34.40311122444177, 0.0]):
        assert math.isclose(value, want, rel_tol=1e-12, abs_tol=1e-12)


def test_allocation_golden(spark):
    # Two published rows plus one filler row that brings the total excess to 957.1510397829006.
    rels = [5.319425002823082, 3.438570352512136]
    excess = [(r - 2.5) / 2.5 * 100 for r in rels]
    filler = 957.1510397829006 - sum(excess)
    rows = [(1, rels[0]), (2, rels[1]), (3, 2.5 + filler / 100 * 2.5)]
    df = spark.createDataFrame(rows, "tag_id long, reliability double")
    from reelscore.operators.allocation import allocate_over_threshold

    got = _by_id(allocate_over_threshold(df, "reliability", 2.5).collect(), "tag_id")
    assert math.isclose(got[1].allocation, 11.782570924073088, rel_tol=1e-12)
    assert math.isclose(got[2].allocation, 3.922350030461318, rel_tol=1e-12)
    assert math.isclose(sum(r.allocation for r in got.values()), 100.0, rel_tol=1e-12)


def test_share_of_zero_total_is_null(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.0)], "k long, v double")
    assert [r.allocation for r in share_of_total(df, "v").collect()] == [None, None]


def test_categories(spark, ratings, movies):
    stats = items.item_stats_decayed(ratings, movies, 2018)
    members = categories.category_members(stats, movies)
    assert sorted((r.movie_id, r.category) for r in members.collect()) == [
        (1, "Action"), (1, "Comedy"), (2, "Drama"), (4, "Action"), (4, "Drama")
    ]
    plain = _by_id(categories.allocate_categories(members, 18).collect(), "category")
    assert math.isclose(plain["Comedy"].allocation, 12.5)
    assert math.isclose(plain["Drama"].allocation, 11.111111, abs_tol=1e-6)
    assert math.isclose(plain["Action"].allocation, 9.027778, abs_tol=1e-6)
    norm = _by_id(categories.allocate_categories(members, normalise=True).collect(), "category")
    assert math.isclose(norm["Comedy"].allocation, 38.297872, abs_tol=1e-6)
    assert math.isclose(norm["Action"].allocation, 27.659574, abs_tol=1e-6)
    assert "Western" not in plain
    # The union of per-genre semi-joins gives the same rows as the exploded form.
    parts = [
        categories.stats_for_category(stats, movies, c).select("movie_id", "category")
        for c in ("Action", "Comedy", "Drama", "Western")
    ]
    union = sorted(tuple(r) for r in categories.union_categories(parts).collect())
    assert union == sorted((r.movie_id, r.category) for r in members.collect())


def test_user_tags(spark):
    rows = [
        (1, 1, "Funny", 1514764800),
        (1, 1, "007", 1514764800),
        (1, 1, "Classic", 0),
        (1, 1, "dark comedy", 1514764800),
        (1, 1, "sci-fi", 1514764800),
        (1, 1, "café", 1514764800),
        (1, 1, '"a,b"', 1514764800),
        (1, 1, "", 1514764800),
        (1, 1, " ", 1514764800),
        (1, 1, "Funny", None),
        (1, 1, None, 1514764800),
        (1, 1, "Line\n", 1514764800),
    ]
    raw = spark.createDataFrame(rows, RAW_USER_TAGS)
    kept = sorted((r.tag, r.ts.year) for r in cleaning.clean_user_tags(raw).collect())
    assert kept == [("007", 2018), ("classic", 1970), ("funny", 2018)]
    reasons = sorted(r.reason for r in cleaning.rejected_user_tags(raw).collect())
    assert reasons == ["empty tag", "no epoch", "no tag"] + ["not alphanumeric"] * 6


def test_hotness(spark):
    rows = [(1, 2, 2.0, 1537948749), (2, 2, 4.0, 1536739149), (3, 2, 0.0, 1537948749), (4, 2, 3.0, 1546300800)]
    r = cleaning.clean_ratings(spark.createDataFrame(rows, RAW_RATINGS))
    got = {x.user_id: (x.weeks, x.hotness) for x in hotness.rating_hotness(r).collect()}
    assert got[1] == (0, 1.0)
    assert got[2][0] == 2 and math.isclose(got[2][1], math.log(4.0) * math.exp(-8), rel_tol=1e-12)
    assert got[3][1] is None
    # A rating after the anchor date does not decay; ln 3 is above the floor of 1.
    assert got[4][0] < 0 and math.isclose(got[4][1], math.log(3.0), rel_tol=1e-12)


def test_latest_reading_ignores_late_older_readings(spark):
    schema = (
        "movie_id long, uploaded_at timestamp, snapshot_at timestamp, plays long, downloads long, "
        "likes long, favourites long"
    )
    import datetime as dt

    up = dt.datetime(2018, 9, 1)
    rows = [
        (1, up, dt.datetime(2018, 9, 20), 100, 10, 5, 1),
        (1, None, dt.datetime(2018, 9, 10), 50, 5, 2, 0),  # arrives late, older
        (1, up, dt.datetime(2018, 9, 20), 100, 10, 5, 1),  # exact repeat
        (2, up, dt.datetime(2018, 9, 21), None, 1, 1, 1),
    ]
    latest = _by_id(hotness.latest_reading(spark.createDataFrame(rows, schema)).collect())
    assert latest[1].plays == 100
    out = _by_id(hotness.engagement_hotness(hotness.latest_reading(spark.createDataFrame(rows, schema))).collect())
    assert out[1].weighted_count == 100 + 20 + 15 + 4
    assert out[2].hotness is None


def test_tag_dictionary_keeps_greatest_trimmed_name(spark):
    rows = [(1, " Dark "), (1, "DARK"), (2, None), (3, "x"), (3, None)]
    d = _by_id(cleaning.tag_dictionary(spark.createDataFrame(rows, "tag_id long, tag string")).collect(), "tag_id")
    assert d[1].tag_name == "Dark" and 2 not in d and d[3].tag_name == "x"


def test_word_count(spark):
    from reelscore.operators.profiling import word_count

    df = spark.createDataFrame([("The Harbor: the END",), ("the\tend  (1998)",), (None,)], "title string")
    got = {r.word: r.n for r in word_count(df, "title").collect()}
    assert got == {"the": 3, "harbor:": 1, "end": 2, "(1998)": 1}


def test_no_python_evaluation_in_core_plans(spark, ratings, movies):
    stats = items.item_stats_decayed(ratings, movies, 2018)
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_tags_whose_scores_differ_only_by_rounding_have_no_spread(spark):
    scores = [0.1 + 0.2, 0.3, 0.3]
    assert len(set(scores)) > 1
    pairs = spark.createDataFrame([(1, s) for s in scores] + [(2, 3.0), (2, 4.0)], "tag_id long, score double")
    names = spark.createDataFrame([(1, "same"), (2, "spread")], "tag_id long, tag_name string")
    got = _by_id(tags.tag_reliability(pairs, names).collect(), "tag_id")
    assert got[1].sd_score == 0 and got[1].reliability is None
    assert got[2].reliability == pytest.approx(7.0)
    shares = tags.allocate_tags_reliable(pairs, names, 2.5).collect()
    assert [(r.tag_id, r.allocation) for r in shares] == [(2, 100.0)]


def test_copies_of_a_row_are_sampled_independently(spark):
    rows = spark.createDataFrame([(1, None)] * 2000, "a long, b string")
    kept = sample_rows(rows, 0.5, None, 3).count()
    assert 900 < kept < 1100
    assert sample_rows(rows.repartition(5), 0.5, None, 3).count() == kept
