"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from reelscore.llm.components import connected_components
from reelscore.llm.documents import rows_of, text_key
from reelscore.llm.exact_dedup import exact_duplicates
from reelscore.llm.fingerprints import simhash
from reelscore.llm.near_dedup import first_variant, linked_fingerprints, near_duplicates, variant_masks
from tests.llm.conftest import odd_rows, table


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_groups_match_brute_force(odd_docs):
    groups = defaultdict(list)
    for i, text, _ in odd_rows():
        groups[plain(text)].append((-len(text or ""), i is None, i or 0, i))
    got = exact_duplicates(odd_docs).collect()
    want = []
    for text, rows in groups.items():
        keep = min(rows)[3]
        want += [(r[3], keep, len(rows), hashlib.sha256(text.encode()).hexdigest()) for r in rows]
    key = lambda r: tuple(str(x) for x in r)
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=key) == sorted(want, key=key)
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_long_texts_that_differ_in_one_character_stay_apart(spark):
    text = ". ".join(f"Sentence number {i} stands tody" for i in range(5000))
    rows = [(1, text, "a"), (2, text[:80_000] + "#" + text[80_001:], "a"), (3, text.replace(" ", "\n"), "b"), (4, text[:-1], "b")]
    got = {r.doc_id: r.keep_id for r in exact_duplicates(table(spark, rows)).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 4}


def test_kept_rows_keep_all_columns_and_leave_one_of_each(odd_docs):
    left = rows_of(odd_docs, exact_duplicates(odd_docs).where("kept"), one_each=True)
    assert left.schema == odd_docs.schema
    texts = [plain(r.text) for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({plain(t) for _, t, _ in odd_rows()})


def brute_simhash(text, shingle):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_match_their_definition():
    for _, text, _ in odd_rows(3):
        assert simhash(text or "", 4) % (1 << 64) == brute_simhash(text, 4)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 7])
@pytest.mark.parametrize("n", [0, 10**8, 10**10])
def test_close_fingerprints_share_a_variant(max_bits, n):
    rng = random.Random(max_bits)
    masks = variant_masks(max_bits, n)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), max_bits):
            b ^= 1 << bit
        assert any((a ^ b) & m % (1 << 64) == 0 for m in masks)


@pytest.mark.parametrize("n", [0, 10**8])
def test_the_first_shared_variant_is_named(spark, n):
    rng = random.Random(9)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    pairs = [(a, a ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))) for a in (rng.getrandbits(64) for _ in range(300))]
    pairs += [(0, 1 << b) for b in range(64)]
    rows = spark.createDataFrame([(signed(a), signed(b)) for a, b in pairs], "a long, b long")
    masks = variant_masks(4, n)
    for r in rows.select("a", "b", first_variant(rows.a, rows.b, 4, n).alias("first")).collect():
        shared = [i for i, m in enumerate(masks) if (r.a ^ r.b) & m == 0]
        assert r.first in shared


def test_large_groups_with_chains_and_outsiders_match_all_pairs(spark):
    rng = random.Random(11)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = {flip(c, n) for c in centres for n in (1, 2, 3, 5, 6, 7) for _ in range(60)} | set(centres)
    for _ in range(40):  # chains that lead away from a centre
        prints.add(flip(rng.choice(sorted(prints)), 4))
    nodes = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = [(a, b) for i, a in enumerate(nodes) for b in nodes[:i] if ((a ^ b) % (1 << 64)).bit_count() <= 4]
    rows = spark.createDataFrame([(p, 1) for p in nodes], "fingerprint long, n long")
    got = {r.node: r.component for r in connected_components(linked_fingerprints(rows, 4)).collect()}
    assert {n: got.get(n, n) for n in nodes} == union(nodes, links)


def union(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_near_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefgh") * 3 + str(rng.randrange(9)) for _ in range(150)) for _ in range(4)]
    rows = [(i, t, "s") for i, (_, t, _) in enumerate(odd_rows(2))]
    for i in range(120):  # chains of small changes
        words = base[i % 4].split()
        words[rng.randrange(150)] = f"w{i}"
        base[i % 4] = " ".join(words)
        rows.append((1000 + i, base[i % 4], "s"))
    prints = {i: brute_simhash(t, 4) for i, t, _ in rows}
    ids = sorted(prints)
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    got = near_duplicates(table(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == union(ids, links)
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert len({r.component_id for r in got}) == sum(r.kept for r in got) > 10


def test_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(7)
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(60)]
    edges += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)] + [(-5, -9), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    assert got == union(nodes, edges)


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates])
def test_odd_and_empty_tables(operator, odd_docs, no_docs):
    assert operator(odd_docs).count() == len(odd_rows())
    assert operator(no_docs).count() == 0


def test_chosen_rows_are_shuffled_once(spark, odd_docs):
    chosen = odd_docs.where("doc_id is null or doc_id >= 300").select("doc_id", text_key(F.col("text")).alias("text_key")).distinct().localCheckpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = rows_of(odd_docs, chosen, one_each=True)
        plan = left._jdf.queryExecution().executedPlan().toString()
        ids = sorted(str(r.doc_id) for r in left.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2  # the rows, and those that choose them
    assert ids == [*(str(i) for i in range(300, 308)), "None", "None"]
