"""Packing, sharding and mixing: what they promise for all rows."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelscore.llm.mixing import mix_sources, repeated_rows, words_taken
from reelscore.llm.packing import OpenSequences, pack_documents, piece_bounds
from reelscore.llm.sharding import assign_shards
from reelscore.llm.subwords import SubwordIds
from tests.llm.conftest import odd_rows, table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PLAIN = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
PLAIN.encode_special_tokens = True
CACHED = SubwordIds(FILE, keep=50)


@settings(max_examples=3000, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t.'sab 　\x1c\x85"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_ids_are_those_of_whole_texts(text):
    assert CACHED(text).tolist() == PLAIN.encode(text, add_special_tokens=False).ids


def test_pieces_round_trip_and_fill_sequences(odd_docs):
    got = pack_documents(odd_docs, FILE, length=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert r.length == len(r.token_ids) <= 256
        assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
        pieces[r.doc_id, r.start, r.piece].append(r.token_ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    for (i, text, _), n in Counter(odd_rows()).items():
        want = [*PLAIN.encode(text or "", add_special_tokens=False).ids, 2]
        if i is None:
            continue
        own = sorted((k, v) for k, v in pieces.items() if k[0] == i)
        assert [t for _, v in own for t in v[0]] == want and all(len(v) == n for _, v in own)
        assert len(own) == -(-len(want) // 256)
    least = sum(r.length for r in got) / 256
    assert len(sequences) <= least * 1.05 + 3  # three tasks


def test_the_fullest_sequence_closes_first():
    packer = OpenSequences(10, 2)
    assert [packer.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # sequence 1 closed with 3 free
    assert packer.place(3) == (0, 6)
    assert packer.place(2) == (2, 8)
    assert piece_bounds(25, 10) == [(0, 5), (5, 15), (15, 25)]


def test_shards_are_equal_and_slots_gapless(spark, odd_docs):
    rows = table(spark, odd_rows() + [(i, f"t{i}", "s") for i in range(10_000, 13_000)])
    got = assign_shards(rows, 8).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == rows.count() and set(slots) == set(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    before = {r.doc_id: r.shard for r in got}
    more = {r.doc_id: r.shard for r in assign_shards(rows, 9).collect()}
    # A plain modulus would move eight rows of nine.
    assert sum(before[i] != more[i] for i in before) < 0.5 * len(before)


def want_targets(sizes, weights, share, most):
    """Share by weight, stop at the limit, and share the excess again until nothing is above."""
    left, open_, target = share * sum(sizes.values()), dict(weights), {}
    while open_:
        level = left / sum(open_.values())
        full = [s for s in open_ if level * open_[s] > most * sizes[s]]
        if not full:
            return target | {s: level * w for s, w in open_.items()}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
            del open_[s]
    return target


@pytest.mark.parametrize("block", [16, 1024])
def test_mix_reaches_its_targets(spark, odd_docs, block):
    documents, pieces = mix_sources(odd_docs, block_words=block)
    got = words_taken(documents, pieces).collect()
    assert len(got) == odd_docs.count()
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        name = (r.no_source, r.source)
        sizes[name] += r.size
        taken[name] += r.taken
        target[name] = r.target
        assert 0 <= r.taken <= 2 * r.size
    want = want_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes))}, 1.5, 2)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 1
    again = words_taken(*mix_sources(odd_docs.repartition(7), block_words=block)).collect()
    assert Counter((r.doc_id, r.taken) for r in again) == Counter((r.doc_id, r.taken) for r in got)


def test_every_stretch_of_the_schedule_has_each_source_in_its_share(spark):
    rows = [(i, "word " * 50, "abc"[i % 3]) for i in range(3000)]
    documents, pieces = mix_sources(table(spark, rows), share=0.5, block_words=50)
    slots = pieces.groupBy("slot").agg(F.min("source").alias("source")).orderBy("slot").collect()
    shares = Counter(r.source for r in slots)
    for at in range(0, len(slots) - 200, 200):
        here = Counter(r.source for r in slots[at : at + 200])
        assert all(abs(here[s] - 200 * shares[s] / len(slots)) <= 8 for s in "abc")


def test_rows_follow_the_schedule_with_copies_a_pass_apart(spark):
    docs = table(spark, [(i, f"word{i} " * 50, "abc"[i % 3]) for i in range(900)])
    documents, pieces = mix_sources(docs, block_words=50)
    got = [(r.doc_id, r.source) for r in repeated_rows(docs, pieces).collect()]
    begun = pieces.where("start = 0").orderBy("slot").collect()
    assert Counter(i for i, _ in got) == Counter(r.doc_id for r in begun)
    places = defaultdict(list)
    for at, (i, _) in enumerate(got):
        places[i].append(at)
    assert min(p[1] - p[0] for p in places.values() if len(p) > 1) > 300
    assert all({s for _, s in got[at : at + 50]} == set("abc") for at in range(0, len(got) - 50, 50))
    first = {r.doc_id: r.first_slot for r in words_taken(documents, pieces).collect()}
    assert all(first[r.doc_id] <= r.slot for r in begun)


def test_repeated_rows_are_each_taken_as_often_as_begun(odd_docs):
    _, pieces = mix_sources(odd_docs)
    got = Counter(r.doc_id for r in repeated_rows(odd_docs, pieces).collect())
    assert got == Counter(r.doc_id for r in pieces.where("start = 0").collect())


def test_empty_tables(no_docs):
    assert pack_documents(no_docs, FILE).count() == 0
    assert assign_shards(no_docs).count() == 0
    assert words_taken(*mix_sources(no_docs)).count() == 0
