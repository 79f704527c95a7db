"""Language-model scores: exact counts, a proper distribution, and better held-out texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscore.llm.attention import STEP, Mixer, Windows
from reelscore.llm.lm_scoring import END, Chances, Knowledge, score_texts, train
from tests.llm.conftest import odd_rows, table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def learnt():
    return F.col("doc_id") % 7 != 2


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


@pytest.mark.parametrize("vocabulary", [5, 200_000])
def test_counts_and_base_scores_are_exact(odd_docs, vocabulary):
    rows = [(i, t) for i, t, _ in odd_rows()]
    known = Counter(w for i, t in rows if i is not None and i % 7 != 2 for w in tokens(t))
    total, kinds = sum(known.values()), len(known)
    want = sorted(
        (str(i), len(tokens(t)), sum(w in known for w in tokens(t)), total,
         round(sum(math.log10((known[w] + 1) / (total + kinds + 1)) for w in tokens(t)), 3))
        for i, t in rows
    )
    got = score_texts(odd_docs, learnt(), FILE, vocabulary=vocabulary).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in got) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_empty_table(no_docs):
    assert score_texts(no_docs, learnt(), FILE).count() == 0


def test_each_word_is_scored_once_and_sees_no_later_word():
    sizes = np.array([1, STEP, 3 * STEP + 5, 7])
    inputs = np.random.default_rng(1).integers(2, 4000, sizes.sum())
    windows = Windows(inputs, sizes)
    assert sorted(windows.outputs[windows.real].tolist()) == list(range(sizes.sum()))
    rng = np.random.default_rng(2)
    mixer = Mixer(rng.normal(0, 1, (4096, 3)), np.zeros(3))
    chances = rng.dirichlet(np.ones(3), sizes.sum()).astype("float32")
    before = mixer.probabilities(windows, chances)
    changed = inputs.copy()
    at = 1 + STEP + 40
    changed[at] += 1
    after = mixer.probabilities(Windows(changed, sizes), chances)
    differ = np.flatnonzero(~np.isclose(before, after))
    assert differ.min() == at and differ.max() < at + 2 * STEP


def test_gradient_steps_follow_the_slope():
    rng = np.random.default_rng(3)
    sizes = np.array([60, 50])
    windows = Windows(rng.integers(2, 30, 110), sizes)
    chances = rng.dirichlet(np.ones(3), 110)
    mixer = Mixer(rng.normal(0, 0.3, (4096, 3)), np.zeros(3))
    mixer.tables = [t.astype("float64") for t in mixer.tables]
    gain = lambda: np.log(mixer.probabilities(windows, chances)).mean()
    start, before = gain(), [t.copy() for t in mixer.tables]
    mixer.learn(windows, chances, 1e-4)
    steps = [(t - b) / 1e-4 for t, b in zip(mixer.tables, before)]
    for table, old in zip(mixer.tables, before):
        table[...] = old
    for table, old, step in zip(mixer.tables, before, steps):
        where = np.unravel_index(np.abs(step).argmax(), step.shape)
        table[where] += 1e-4
        assert (gain() - start) / 1e-4 == pytest.approx(step[where], rel=0.02)
        table[...] = old


def test_chances_are_worked_out_once_for_each_different_word():
    counts = np.array([[3.0, 0.0], [1.0, 5.0], [0.0, 2.0], [4.0, 4.0]])
    word, group = counts.nonzero()
    known = Knowledge(["ab", "cd", "ef", END], (word, group, counts[word, group]), counts.sum(0) + 6, FILE)
    rows = np.array([2, 2, 0, 4, 2, 0, 4])
    chances = Chances(known, rows)
    assert len(chances) == 7 and len(chances.found) == 3
    own = np.vstack([[7.0, 7.0], counts])  # the first row is for all other words
    want = (own + known.general[:, None]) / known.sizes
    places = np.array([[0, 2], [6, 5]])
    assert chances[places] == pytest.approx(want[rows[places]])


def test_every_word_of_a_training_text_is_learnt_from(spark):
    words = [a + b for a in "bcdfghklmn" for b in "aeiou"] * 12
    kinds = sorted(set(words))
    counts = np.random.default_rng(5).integers(1, 90, (len(kinds) + 1, 2)).astype("float64")
    known = Knowledge([*kinds, END], (*np.indices(counts.shape).reshape(2, -1), counts.ravel()), counts.sum(0), FILE)
    for i, word in enumerate(kinds):  # each word an input of its own
        known.inputs[known.rows[word.encode()]] = 10 + i
    before = known.mixer.tables[0].copy()
    text = " ".join(sorted(words))
    train(spark.createDataFrame([(text,)], "text string"), known)
    changed = np.flatnonzero((known.mixer.tables[0] != before).any(1))
    assert set(range(10, 10 + len(kinds))) <= set(changed.tolist())


def test_held_out_texts_in_two_languages_beat_word_frequencies(spark):
    rng = random.Random(4)
    words = [[f"{a}{b}" for a in "bcdfghklmn" for b in ends] for ends in (["an", "ur", "osk", "elt"], ["io", "esse", "ata", "ucci"])]
    rows = [(i, " ".join(rng.choices(words[i % 2], range(1, 41), k=120)), "s") for i in range(400)]
    docs = table(spark, rows).withColumn("lang", F.concat(F.lit("l"), F.col("doc_id") % 2))
    got = score_texts(docs, learnt(), FILE).where("not learnt_from").collect()
    assert len(got) == 57
    assert sum(r.score for r in got) > sum(r.base_score for r in got) + 0.2 * sum(r.n_tokens for r in got)


def test_small_languages_have_word_distributions_of_their_own(spark):
    rng = random.Random(6)
    sizes = [60] * 8 + [30] * 8
    words = [[f"{a}{b}{c}" for a in "bcdfghkl" for b in "aeiou"] for c in "bcdfghklmnprstvz"]
    languages = [i for i, n in enumerate(sizes) for _ in range(n)]
    rows = [(i, " ".join(rng.choices(words[k], k=150)), "s") for i, k in enumerate(languages)]
    names = F.element_at(F.array(*[F.lit(f"l{k}") for k in languages]), (F.col("doc_id") + 1).cast("int"))
    got = score_texts(table(spark, rows).withColumn("lang", names), learnt(), FILE).where("not learnt_from").collect()
    of = lambda small: np.mean([r.score / r.n_tokens for r in got if (languages[r.doc_id] >= 8) == small])
    assert of(True) > of(False) - 0.3
