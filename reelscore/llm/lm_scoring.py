"""Language-model scores of whole texts, learnt from the corpus itself.

Spark counts every word of all training texts. The most frequent words make up the
vocabulary, with a distribution per group of documents, such as a language; other
words are spelled in subwords. A causal self-attention model, trained on windows of
all training texts, weighs the distributions as a text goes on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.attention import INPUTS, Mixer, Windows
from reelscore.llm.documents import SPACE, result_schema, text_key
from reelscore.llm.subwords import shared_subword_ids

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = ""  # stands for a text's end among the words
SMOOTHING = 100.0
DOCS_AT_ONCE = 200
LAST = (1 << 63) - 1
# A word outside the vocabulary is taken for one of the training texts' other
# words with this chance, else for a new one.
SEEN_BEFORE = 0.6


class Spelling:
    """Probability of a word from pairs of neighbouring subwords, counted once per vocabulary word."""

    def __init__(self, words: list[list[int]], n_ids: int = 50_257):
        """``words``: the ids of each word."""
        stop = n_ids  # ends each word and stands before it
        after = np.array([i for ids in words or [[]] for i in (*ids, stop)], "int64")
        before = np.append(stop, after[:-1])
        self.base = stop + 1
        self.pairs, self.times = np.unique(before * self.base + after, return_counts=True)
        self.single = (np.bincount(after, minlength=self.base) + 0.5) / (len(after) + 0.5 * self.base)
        self.total = np.bincount(before, minlength=self.base)
        self.kinds = np.bincount(self.pairs // self.base, minlength=self.base)

    def log10(self, words: list[list[int]]) -> np.ndarray:
        """The log10 probability of each word, given by its ids."""
        after = np.array([i for ids in words for i in (*ids, self.base - 1)], "int64")
        ends = np.cumsum([len(ids) + 1 for ids in words])
        first = np.append(0, ends[:-1])
        before = np.append(self.base - 1, after[:-1])
        key = before * self.base + after
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        times = np.where(self.pairs[at] == key, self.times[at], 0)
        kinds = np.maximum(self.kinds[before], 1)
        return np.add.reduceat(np.log10((times + kinds * self.single[after]) / (self.total[before] + kinds)), first)


class Knowledge:
    """What the scorers need: vocabulary, counts, distributions per group, spelling and the attention model.

    Row 0 is for all words outside the vocabulary together. A word's input comes from
    its first subword; 1 is the start of a text and 0 a word outside the vocabulary.
    Counts are kept for the pairs of word and group that occur, row after row.
    """

    def __init__(self, words: list[str], pairs: tuple[np.ndarray, np.ndarray, np.ndarray], group_sizes: np.ndarray, tokenizer: str):
        """``pairs``: place in ``words``, group and count of each pair that occurs."""
        ids_of = shared_subword_ids(tokenizer)
        self.tokenizer = tokenizer
        self.rows = {w.encode(): i + 1 for i, w in enumerate(words)}
        word, group, times = pairs
        n_groups = len(group_sizes)
        other = np.maximum(group_sizes - np.bincount(group, times, n_groups), 0) + 1.0
        row = np.append(np.zeros(n_groups, "int64"), word + 1)
        order = np.argsort(row, kind="stable")
        row, group, times = row[order], np.append(np.arange(n_groups), group)[order], np.append(other, times)[order]
        self.groups, self.times = group.astype("int32"), times.astype("float32")
        self.starts = np.append(0, np.cumsum(np.bincount(row, minlength=len(words) + 1)))
        every = np.bincount(row, times, len(words) + 1)
        self.counts = np.append(0, every[1:])
        self.general = (SMOOTHING * (every + 1e-3) / (every + 1e-3).sum()).astype("float32")
        sizes = np.bincount(group, times, n_groups)
        self.sizes = (sizes + SMOOTHING).astype("float32")
        spelled = [ids_of.encode(" " + w) if w != END else [] for w in words]
        self.inputs = np.array([0, *(2 + (ids or [0])[0] % (INPUTS - 2) for ids in spelled)], "int32")
        seen = np.zeros((INPUTS, n_groups))
        np.add.at(seen, (self.inputs[row], group), times)
        evidence = np.log((seen + 1) / (seen.sum(0) + INPUTS))
        self.spelling = Spelling([ids for ids in spelled if ids])
        self.mixer = Mixer(evidence - evidence.mean(1, keepdims=True), np.log(sizes / sizes.sum()))


class Chances:
    """The probability of each word of some texts in each group's distribution, worked out once for each different word."""

    def __init__(self, known: Knowledge, rows: np.ndarray):
        used = np.zeros(len(known.general), bool)
        used[rows] = True
        kinds, n_groups = np.flatnonzero(used), len(known.sizes)
        first = known.starts[kinds]
        n = known.starts[kinds + 1] - first
        begins = np.cumsum(n) - n
        at = np.arange(n.sum()) + np.repeat(first - begins, n)
        found = np.repeat(known.general[kinds], n_groups)
        found[np.repeat(np.arange(len(kinds)) * n_groups, n) + known.groups[at]] += known.times[at]
        self.found = found.reshape(-1, n_groups)
        self.found /= known.sizes
        self.places = (np.cumsum(used) - 1)[rows]

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self.found.take(self.places.take(places), 0)


class Reader:
    """Turns texts into the model's inputs and the chances of their words."""

    def __init__(self, known: Knowledge):
        self.known, self.ids_of, self.spelled = known, shared_subword_ids(known.tokenizer), {}

    def spell(self, words: list[str]) -> list[float]:
        """Each word's probability when spelled."""
        new = list(set(words) - self.spelled.keys())
        if len(self.spelled) + len(new) > 300_000:
            self.spelled, new = {}, list(set(words))
        if new:
            self.spelled.update(zip(new, self.known.spelling.log10([self.ids_of.encode(" " + w) for w in new]).tolist()))
        return [self.spelled[w] for w in words]

    def read(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """The words outside the vocabulary, the vocabulary row of every word and end, the inputs, and the texts' sizes."""
        split = [t.encode("utf-8", "surrogatepass").lower().split() for t in texts]
        sizes = np.array([len(own) + 1 for own in split])
        words, ends = list(chain.from_iterable(split)), np.cumsum(sizes) - 1
        found = np.fromiter(map(self.known.rows.get, words, repeat(0)), "int64", len(words))
        rows = np.insert(found, ends - np.arange(len(ends)), self.known.rows[END.encode()])
        inputs = np.empty(len(rows), "int64")
        inputs[1:] = self.known.inputs[rows[:-1]]
        inputs[ends + 1 - sizes] = 1
        return [words[i].decode("utf-8", "replace") for i in np.flatnonzero(found == 0)], rows, inputs, sizes


def word_counts(rows: DataFrame) -> DataFrame:
    """(word, group, n) over all texts, with END once for each text."""
    parts = rows.select("group", F.explode(F.split("text", f"[{SPACE}]+")).alias("word"))
    ascii_only = F.length("word") == F.octet_length("word")  # lower() changes A-Z alone there, and is faster
    lowered = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, UPPER.lower()))
    words = parts.where("word != ''").select("group", lowered.alias("word"))
    ends = rows.select("group", F.lit(END).alias("word"))
    return words.groupBy("word", "group").agg(F.count(F.lit(1)).alias("n")).unionByName(ends.groupBy("word", "group").agg(F.count(F.lit(1)).alias("n")))


def least_count(totals: DataFrame, vocabulary: int) -> int:
    """The count from which on there are at most ``vocabulary`` words, to an eighth of a power of two."""
    size = F.floor(F.log2("n") * 8)
    least, words = None, 0
    for r in sorted(totals.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("n")).collect(), key=lambda r: -r.size):
        words += r.words
        if words > vocabulary:
            break
        least = r.n
    return LAST if least is None else least


def train(rows: DataFrame, known: Knowledge) -> None:
    """Train the attention model on every window of every training text.

    Each task takes gradient steps over its texts, and the tasks' tables are
    averaged, weighted by their words, in two levels of groups of tasks.
    """
    shared = rows.sparkSession.sparkContext.broadcast(known)
    schema = "level int, words double, tables binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, words = Reader(shared.value), 0
        mixer = Mixer(*shared.value.mixer.tables[::4]).load(shared.value.mixer.flat())
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                _, vocabulary, inputs, sizes = reader.read(batch.column(0).slice(at, DOCS_AT_ONCE).to_pylist())
                mixer.learn(Windows(inputs, sizes), Chances(shared.value, vocabulary), rate=2.0 / math.sqrt(1 + words / 1e6))
                words += len(inputs)
        if words:
            level = TaskContext.get().partitionId() % 256
            yield pa.RecordBatch.from_pydict({"level": pa.array([level], pa.int32()), "words": [float(words)], "tables": [mixer.flat().tobytes()]})

    def average(table: pa.Table) -> pa.Table:
        words = table.column("words").to_numpy()
        mean = sum(w / words.sum() * np.frombuffer(t.as_py(), "float32") for w, t in zip(words, table.column("tables")))
        return pa.table({"level": pa.array([0], pa.int32()), "words": [float(words.sum())], "tables": [mean.astype("float32").tobytes()]})

    learnt = rows.select("text").mapInArrow(learn, schema)
    means = learnt.groupBy("level").applyInArrow(average, schema).withColumn("level", F.lit(0)).groupBy("level").applyInArrow(average, schema)
    for row in means.collect():  # one row, or none without texts
        known.mixer.load(np.frombuffer(row.tables, "float32"))


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    tokenizer: str,
    vocabulary: int = 200_000,
    doc_id: str = "doc_id",
    text: str = "text",
    group: str = "lang",
) -> DataFrame:
    """One row per row of ``docs`` with the log10 probability of its text, end included.

    The model learns from the rows where ``learn_from`` holds. Words are what
    stands between ASCII white space, A-Z in lower case. The ``vocabulary`` most
    frequent ones keep their own probabilities, in each group of the training texts;
    rows with a null group are one group. Null texts count as empty and have an end only.

    Columns: doc_id, text_key, learnt_from, n_tokens (words and the end), n_known
    (those in training texts), train_tokens, base_score (by add-one word
    frequencies alone) and score. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        text_key(F.col(text)).alias("text_key"),
        F.coalesce(learn_from, F.lit(False)).alias("learnt_from"),
        F.col(group).cast("string").alias("group"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    counts = word_counts(rows.where("learnt_from")).checkpoint()
    totals = counts.groupBy("word").agg(F.sum("n").alias("n"))
    group_sizes = {r.group: r.n for r in counts.groupBy("group").agg(F.sum("n").alias("n")).collect()} or {None: 0}
    n_train, n_words = sum(group_sizes.values()), totals.count()
    least = least_count(totals, vocabulary)
    in_groups = counts.groupBy("word").agg(F.sum("n").alias("total"), F.collect_list(F.struct("group", "n")).alias("own"))
    frequent = in_groups.where((F.col("total") >= least) | (F.col("word") == END)).select("word", F.size("own").alias("size"), "own").toArrow()
    words = frequent.column("word").to_pylist() or [END]  # END alone: nothing to learn from
    own = pa.chunked_array([c.flatten() for c in frequent.column("own").chunks], frequent.schema.field("own").type.value_type).combine_chunks()
    pairs = (
        np.repeat(np.arange(frequent.num_rows), frequent.column("size").to_numpy()),
        pc.index_in(own.field("group"), pa.array(list(group_sizes), own.field("group").type)).to_numpy(zero_copy_only=False).astype("int64"),
        own.field("n").to_numpy(zero_copy_only=False).astype("float64"),
    )
    known = Knowledge(words, pairs, np.array(list(group_sizes.values()), "float64"), tokenizer)
    train(rows.where("learnt_from"), known)
    shared = spark.sparkContext.broadcast(known)
    schema = result_schema(rows, "text_key long, learnt_from boolean, n_tokens long, n_known long, base double, score double, rare array<struct<word: string, spelled: double>>")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, known = Reader(shared.value), shared.value
        log_counts = np.log10(known.counts + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(at, DOCS_AT_ONCE)
                rare, vocabulary, inputs, sizes = reader.read(some.column(4).to_pylist())
                scores = np.log10(known.mixer.probabilities(Windows(inputs, sizes), Chances(known, vocabulary)))
                first = np.cumsum(sizes) - sizes
                spelled = pa.StructArray.from_arrays([pa.array(rare, pa.string()), pa.array(reader.spell(rare), pa.float64())], ["word", "spelled"])
                n_rare = np.add.reduceat((vocabulary == 0).astype("int32"), first)
                yield pa.RecordBatch.from_arrays(
                    [
                        *some.columns[:3],
                        pa.array(sizes),
                        pa.array(np.add.reduceat((known.counts[vocabulary] > 0).astype("int64"), first)),
                        pa.array(np.add.reduceat(log_counts[vocabulary], first)),
                        pa.array(np.add.reduceat(scores, first)),
                        pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), spelled),
                    ],
                    names=schema.names,
                )

    scored = rows.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    n_other = float(max(1, n_train - known.counts.sum()))
    chance = SEEN_BEFORE * F.coalesce("n", F.lit(0)) / n_other + (1 - SEEN_BEFORE) * F.pow(F.lit(10.0), "spelled")
    rare = (
        scored.select("row", F.inline("rare"))
        .join(totals.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("more_base"),
            F.sum(F.coalesce(F.log10(F.nullif(chance, F.lit(0.0))), F.col("spelled"))).alias("more_score"),
        )
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "text_key",
        "learnt_from",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * math.log10(n_train + n_words + 1)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
