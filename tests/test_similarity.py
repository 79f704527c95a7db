"""Top-k cosine similarity: against SQL brute force, across block counts, on hand vectors."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import types as T

from reelscore.operators import similarity as sim_ops
from reelscore.operators.overlap import liked_together
from reelscore.plans import inputs
from reelscore.plans.reference_sql import reference_sql
from reelscore.plans.similarity import similar_movies_genome
from reelscore.sources.tables import read_raw
from tests.compare import duck_views


def _by_movie(rows):
    out = {}
    for r in rows:
        out.setdefault(r[0], []).append((r[1], r[2], r[3]))
    return {m: sorted(v) for m, v in out.items()}


def _assert_same_ranking(got, expected, tol=1e-9):
    g, e = _by_movie(got), _by_movie(expected)
    assert g.keys() == e.keys()
    for movie in e:
        assert len(g[movie]) == len(e[movie]), movie
        for (rg, og, sg), (re_, oe, se) in zip(g[movie], e[movie]):
            assert rg == re_
            assert math.isclose(sg, se, rel_tol=tol, abs_tol=tol), (movie, rg, sg, se)
            if og != oe:
                # Only near-equal similarities may swap partners.
                others = {o: s for _, o, s in e[movie]}
                assert og in others and abs(others[og] - sg) < 1e-9, (movie, rg, og, oe)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = similar_movies_genome(spark, folder).collect()
    expected = duck_views(folder).execute(reference_sql()["similar_movies_genome"]).fetchall()
    _assert_same_ranking(got, expected)


def test_block_count_does_not_change_result(spark, sf001):
    vectors = sim_ops.relevance_vectors(read_raw(spark, sf001, "genome_scores"), inputs.dictionary(spark, sf001))
    one = sim_ops.similar_movies(vectors, 5, 1).collect()
    many = sim_ops.similar_movies(vectors, 5, 7).collect()
    _assert_same_ranking(many, one)


def test_hand_vectors(spark):
    schema = T.StructType(
        [
            T.StructField("movie_id", T.LongType()),
            T.StructField("tag_id", T.LongType()),
            T.StructField("relevance", T.DoubleType()),
        ]
    )
    rows = [
        (1, 1, 1.0), (1, 2, 0.0),
        (2, 1, 1.0), (2, 2, 1.0),
        (3, 1, 0.0), (3, 2, 1.0),
        (3, 2, 1.0),  # an exact copy counts once
        (4, 1, 0.0), (4, 2, None),  # all zero: skipped
        (5, 9, 1.0),  # tag outside the dictionary: ignored, so all zero
    ]
    scores = spark.createDataFrame(rows, schema)
    dictionary = spark.createDataFrame([(1, "a"), (2, "b")], "tag_id long, tag_name string")
    out = sim_ops.similar_movies(sim_ops.relevance_vectors(scores, dictionary), 2, 3).collect()
    got = {(r.movie_id, r.rank): (r.other_movie_id, r.similarity) for r in out}
    h = 1 / math.sqrt(2)
    assert set(m for m, _ in got) == {1, 2, 3}
    assert got[(1, 1)][0] == 2 and math.isclose(got[(1, 1)][1], h)
    assert got[(1, 2)][0] == 3 and got[(1, 2)][1] == 0.0
    assert got[(2, 1)][0] == 1 and got[(2, 2)][0] == 3  # equal similarity: smaller id first
    assert math.isclose(got[(2, 2)][1], h)


def test_liked_together_matches_brute_force_with_very_active_users(spark):
    rng = random.Random(6)
    likes = {(u, m) for u in range(60) for m in rng.sample(range(90), rng.choice([0, 1, 3, 10, 40]))}
    likes |= {(u, m) for u in (1000, 1001, 1002) for m in range(400)}  # users with more pairs than all others together
    fans = defaultdict(set)
    for u, m in likes:
        fans[m].add(u)
    want = {}
    for m in fans:
        own = [(-len(fans[m] & fans[o]) / len(fans[m] | fans[o]), o) for o in fans if o != m and len(fans[m] & fans[o]) >= 3]
        want |= {(m, i + 1): (o, -s) for i, (s, o) in enumerate(sorted(own)[:4])}
    table = spark.createDataFrame(sorted(likes), "user_id long, movie_id long").repartition(5)
    for block_size in (30, 500):
        got = liked_together(table, k=4, min_common=3, block_size=block_size).collect()
        assert {(r.movie_id, r.rank): (r.other_movie_id, r.similarity) for r in got} == want
        assert all(r.n_common == len(fans[r.movie_id] & fans[r.other_movie_id]) for r in got)
    assert liked_together(table.limit(0)).count() == 0


def test_likes_go_only_to_blocks_where_their_user_likes_something(spark, monkeypatch):
    likes = spark.createDataFrame([(u, 2 * (u % 200) + i) for u in range(1000) for i in range(2)], "user_id long, movie_id long")
    sent, repartition = [], type(likes).repartition

    def counted(rows, *by):
        sent.append(rows.where("movie_id is null" if "places" in rows.columns else "true").count())
        return repartition(rows, *by)

    monkeypatch.setattr(type(likes), "repartition", counted)
    got = liked_together(likes, block_size=10).collect()
    assert {(r.movie_id, r.other_movie_id, r.n_common) for r in got} == {(m, m ^ 1, 5) for m in range(400)}
    assert sent and sum(sent) <= 3 * 1000  # not once for each of 40 blocks
