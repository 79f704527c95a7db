"""Toxicity scores on made-up texts with planted insults, held out from learning."""

from __future__ import annotations

import random

import pytest

from reelscore.llm.toxicity import exchange, learn, marks, score_toxicity
from tests.llm.conftest import WORDS, odd_rows, table

# Invented insults, one with changing endings.
RUDE = ["blorgface", "snivelo", "snivela", "snivelum", "snivelix", "snivelat"]


def made_up(n, seed, group_share=0.0):
    """(id, text, toxic): toxic texts have an insult; a share of them names one group, clean texts do not."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(RUDE[:-1]).title() + "!")
            if rng.random() < group_share:
                words.insert(0, "Muslims")
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def fitted(spark, rows, **options):
    docs = table(spark, [(i, t, "s") for i, t, _ in rows])
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows], "doc_id long, toxic int, text string")
    return learn(docs, labels, **options)


def test_held_out_insults_are_found_and_clean_texts_left_alone(spark):
    model = fitted(spark, made_up(600, 1))
    new = made_up(200, 2) + [(1000, "river snivelat stone", 1)]  # an ending that no labelled text has
    got = {r.doc_id: r.score for r in score_toxicity(table(spark, [(i, t, "s") for i, t, _ in new]), model).collect()}
    assert all((got[i] >= 0.3) == bool(y) for i, _, y in new)


def test_swapped_groups_keep_neutral_mentions_clean(spark):
    rows = made_up(600, 3, group_share=0.9)
    neutral = "Muslims walk under the light of the market"
    plain, fair = (fitted(spark, rows, fairness=f).scorer() for f in (0.0, 1.0))
    assert plain(neutral) > 3 * fair(neutral)
    assert fair(neutral) < 0.3
    assert abs(fair(neutral) - fair(neutral.replace("Muslims", "Christians"))) < 0.05
    assert fair("blorgface " + neutral) > 0.3


def test_marks_and_exchange():
    assert marks("stone") == ["stone.", "sto", "ston"]
    assert exchange([("a", "b", "c")]) == {"a": "b", "b": "c", "c": "a"}


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = learn(odd_docs, none)
    got = score_toxicity(odd_docs, model).collect()
    assert len(got) == len(odd_rows())
    assert all(r.score == pytest.approx(1 / 11) for r in got)
    assert score_toxicity(no_docs, learn(no_docs, none)).count() == 0
    clean = spark.createDataFrame([(i, 0) for i in range(40)], "doc_id long, toxic int")
    assert all(r.score < 0.1 for r in score_toxicity(odd_docs, learn(odd_docs, clean)).collect())


def test_the_same_labels_give_the_same_model(spark):
    rows = made_up(300, 4)
    assert fitted(spark, rows) == fitted(spark, rows[::-1])
