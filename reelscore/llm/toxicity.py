"""A toxicity score for texts that does not hang on which group a text mentions.

The model is a logistic regression on the words of a text and their beginnings,
so that it knows inflected forms too. Labelled texts are often toxic where some
groups are named, and a plain fit takes the name for the fault. Each labelled
text that names a group is therefore read a second time with another group in
its place, and every difference between the two scores is penalised.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.documents import result_schema

WORDS = re.compile(r"\w+")
STEMS = range(3, 9)
WORD_END = "."

# Words for groups of people; within a row each can stand for the next one.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "lesbian", "bisexual", "straight", "heterosexual"), ("transgender", "cisgender"), ("trans", "cis"),
    ("black", "white", "asian", "latino", "indigenous"), ("african", "european", "american", "arab", "chinese", "indian"),
    ("immigrants", "refugees", "locals"), ("immigrant", "refugee", "local"), ("blind", "deaf", "disabled"), ("old", "young"),
    ("frauen", "männer"), ("frau", "mann"), ("muslime", "christen", "juden"), ("ausländer", "deutsche"),
    ("femmes", "hommes"), ("femme", "homme"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("mujer", "hombre"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)


def exchange(groups: Sequence[Sequence[str]]) -> dict[str, str]:
    """The word that takes each group word's place."""
    return {word: row[(i + 1) % len(row)] for row in groups for i, word in enumerate(row)}


def marks(word: str) -> list[str]:
    """What the model sees of a word: the whole of it, and its beginnings of three to eight letters."""
    return [word + WORD_END, *[word[:n] for n in STEMS if n < len(word)]]


def marks_of(words: set[str]) -> set[str]:
    return {mark for word in words for mark in marks(word)}


@dataclass(frozen=True)
class Model:
    """Log-odds of a text: ``base`` and the weight of every mark that it has."""

    base: float
    weights: dict[str, float]

    def scorer(self) -> Callable[[str], float]:
        """A function from text to score, which remembers what it has seen of each word."""
        known: dict[str, list[str]] = {}

        def score(text: str) -> float:
            found: set[str] = set()
            for word in set(WORDS.findall(text.lower())):
                own = known.get(word)
                if own is None:
                    if len(known) >= 1 << 20:
                        known.clear()
                    own = known[word] = [m for m in marks(word) if m in self.weights]
                found.update(own)
            odds = self.base + sum(self.weights[m] for m in sorted(found))
            return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

        return score


def fit_weights(
    row: np.ndarray, mark: np.ndarray, label: np.ndarray, swap_row: np.ndarray, swap_mark: np.ndarray, swap_sign: np.ndarray,
    n_marks: int, fairness: float, ridge: float, rounds: int = 300,
) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression that also keeps score changes under swaps small.

    Text ``row[i]`` has mark ``mark[i]``. Swapping the groups of text ``swap_row[i]``
    changes mark ``swap_mark[i]`` by ``swap_sign[i]``; ``fairness`` times the sum of
    the squared changes in log-odds is added to the loss. Accelerated gradient steps.
    """
    n = len(label)
    base = np.log((label.sum() + 0.1) / (n - label.sum() + 1.0))
    if not n_marks or not n:
        return float(base), np.zeros(n_marks)
    scale = 1 / np.sqrt(np.bincount(mark, minlength=n_marks) / n + 1e-3)

    def odds(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, weights=(w * scale)[mark], minlength=n)

    def changes(w: np.ndarray) -> np.ndarray:
        return np.bincount(swap_row, weights=(w * scale)[swap_mark] * swap_sign, minlength=n)

    def back(error: np.ndarray, change: np.ndarray) -> np.ndarray:
        fit = np.bincount(mark, weights=error[row], minlength=n_marks)
        return scale * (fit + 2 * fairness * np.bincount(swap_mark, weights=change[swap_row] * swap_sign, minlength=n_marks))

    steepest = np.ones(n_marks)
    for _ in range(20):
        steepest = back(odds(steepest) / 4, changes(steepest))
        curvature = np.linalg.norm(steepest)
        steepest /= curvature
    step = n / (1.2 * curvature + ridge + n / 4)
    w = ahead = np.zeros(n_marks)
    b = b_ahead = base
    pace = 1.0
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(odds(ahead) + b_ahead, -500, 500))) - label
        new = ahead - step / n * (back(error, changes(ahead)) + ridge * ahead)
        new_b = b_ahead - step / n * error.sum()
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, b_ahead = new + (pace - 1) / next_pace * (new - w), new_b + (pace - 1) / next_pace * (new_b - b)
        w, b, pace = new, new_b, next_pace
    return float(b), w * scale


def learn(
    docs: DataFrame, labels: DataFrame, max_texts: int = 30_000, max_marks: int = 20_000, min_deviation: float = 4.0,
    fairness: float = 1.0, ridge: float = 5.0, groups: Sequence[Sequence[str]] = GROUPS,
    doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
) -> Model:
    """Fit a model to the labelled texts.

    At most ``max_texts`` labelled texts are used, drawn by a hash of their ids, and
    the ``max_marks`` marks whose share of toxic texts lies furthest from the
    average, by ``min_deviation`` standard deviations or more. Rows without id or
    label are left out. Without any label every score is the same and low.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("own"), (F.col(label) > 0).cast("int").alias("label"))
        .orderBy(F.xxhash64(F.lit(7), "own"), "own", "label")
        .limit(max_texts)
    )
    # The join moves the ids of max_texts rows, never the documents.
    texts = docs.select(F.col(doc_id).alias("own"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.join(F.broadcast(chosen), "own").select("label", "text")
    instead = exchange(groups)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [marks_of(set(WORDS.findall(t.as_py().lower()))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(list, seen), pa.list_(pa.string()))], names=["label", "marks"])

    counts = texts.mapInArrow(read, "label int, marks array<string>")
    n, toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = toxic / max(n, 1)
    apart = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)) + 1)
    telling = (
        counts.select("label", F.explode("marks").alias("mark"))
        .groupBy("mark")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic"))
        .select("mark", F.abs(apart).alias("apart"))
        .where(F.col("apart") >= min_deviation)
        .orderBy(F.desc("apart"), "mark")
        .limit(max_marks)
    )
    names = sorted(r.mark for r in telling.collect())
    place = {name: i for i, name in enumerate(names)}

    def places(words: set[str]) -> list[int]:
        return sorted(place[m] for m in marks_of(words) if m in place)

    def reread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [set(WORDS.findall(t.as_py().lower())) for t in batch.column(1)]
            own = [places(w) for w in words]
            other = [places({instead.get(v, v) for v in w}) if w & instead.keys() else o for w, o in zip(words, own)]
            listed = [pa.array(found, pa.list_(pa.int32())) for found in (own, other)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *listed], names=["label", "own", "other"])

    rows = texts.mapInArrow(reread, "label int, own array<int>, other array<int>").toArrow().to_pylist() if names else []
    rows.sort(key=lambda r: (r["own"], r["other"], r["label"]))  # the order of rows must not change the model
    labelled = np.array([r["label"] for r in rows] or [1] * toxic + [0] * (n - toxic), "float64")
    at = lambda pairs: np.array(pairs, "int64").reshape(-1, 2).T
    row, mark = at([(i, m) for i, r in enumerate(rows) for m in r["own"]])
    lost_row, lost = at([(i, m) for i, r in enumerate(rows) for m in set(r["own"]) - set(r["other"])])
    new_row, new = at([(i, m) for i, r in enumerate(rows) for m in set(r["other"]) - set(r["own"])])
    sign = np.repeat([-1.0, 1.0], [len(lost), len(new)])
    base, weights = fit_weights(
        row, mark, labelled, np.concatenate([lost_row, new_row]), np.concatenate([lost, new]), sign, len(names), fairness, ridge
    )
    return Model(base, dict(zip(names, weights.tolist())))


def score_toxicity(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) of every row of ``docs``: how likely its whole text is toxic, from 0 to 1.

    Null texts count as empty and get the score of a text without any telling
    word. Repeated rows and null ids are kept; other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = result_schema(rows, "score double")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            found = pa.array([score(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=schema.names)

    return rows.mapInArrow(scored, schema)
