"""Removal of repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest

from reelscore.llm.suffix_dedup import in_several, remove_repeats
from tests.llm.conftest import odd_rows, table


def brute(rows, length):
    """Rows (id, bytes, removed bytes, runs, digest), judged run by run."""
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text, _ in rows:
        raw = (text or "").encode()
        for at in range(len(raw) - length + 1):
            gram = raw[at : at + length]
            first[gram] = min(order(i), first.get(gram, order(i)))
    for i, text, _ in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            if first[raw[at : at + length]] < order(i):
                gone[at : at + length] = b"\1" * length
        rest = bytes(b for b, g in zip(raw, gone) if not g)
        yield str(i), len(raw), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(rest).hexdigest()


def shared_passages(seed):
    """Texts of many short and long passages that others have, cut anywhere."""
    rng = random.Random(seed)
    alphabet = ["ab", "abcdefgh ", "é漢 xyzuvw"][seed % 3]
    pool = "".join(rng.choice(alphabet) for _ in range(4000))
    rows = []
    for i in range(60):
        text = ""
        for _ in range(rng.randrange(6)):
            at, n = rng.randrange(3900), rng.choice([20, 49, 50, 51, 70, 300])
            text += pool[at : at + n] + "".join(rng.choice("qrstmn") for _ in range(rng.randrange(60)))
        rows.append((rng.randrange(1000) if i % 7 else 5, text, "s"))
    return rows + [(2000 + i, "a" * (45 + i), "s") for i in range(10)]


@pytest.mark.parametrize("seed", range(3))
def test_removed_bytes_match_brute_force(spark, seed):
    rows = shared_passages(seed)
    got = remove_repeats(table(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, len(r.spans), r.rest_sha256) for r in got) == sorted(brute(rows, 50))
    assert all(hashlib.sha256(r.rest).hexdigest() == r.rest_sha256 for r in got)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    got = remove_repeats(odd_docs, with_rest=False).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, len(r.spans), r.rest_sha256) for r in got) == sorted(brute(odd_rows(), 50))
    assert remove_repeats(no_docs).count() == 0


def test_hashes_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    hashes = spark.range(100).selectExpr("id % 60 hash", "id owner").mapInArrow(noted, "hash long, owner long")
    assert len(in_several(hashes).collect()) == 80
    assert made.value == 100
