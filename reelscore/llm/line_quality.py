"""Quality rules for documents, with lines that many documents of a host share.

A line that stands in many different documents of one host is part of its
pages' frame, not of what they say. Such lines are taken out, and a document
that keeps too little is rejected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.documents import result_schema, text_key

SYMBOLS = re.compile(r"[#*$%&|<>]")
DIGITS = re.compile(rb"[0-9]+")
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside a run of ``window`` (a power of two) words that occurs twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.array([numbers.setdefault(w, len(numbers)) for w in words], "int64")
    width = 1
    while width < window:  # name the runs of twice the width by the names of their halves
        pairs = runs[:-width] * (runs.max() + 1) + runs[width:]
        runs = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    twice = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, "int64")
    edges[: len(runs)] += twice
    edges[window : window + len(runs)] -= twice
    return int(np.count_nonzero(np.cumsum(edges)))


def line_name(words: list[bytes]) -> int:
    """Hash of a line without case, spacing and the values of its numbers."""
    return xxhash.xxh64_intdigest(DIGITS.sub(b"0", b" ".join(words).lower())) - (1 << 63)


def describe(text: str) -> tuple[list[int], dict[int, int], int]:
    """A text's counts, the words in each of its lines by line name, and the hash of all its lines' names."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines: dict[int, int] = {}
    whole = xxhash.xxh64()
    seen: set[bytes] = set()
    repeated = 0
    for line in raw.split(b"\n"):
        if own := line.split():
            repeated += line in seen
            seen.add(line)
            name = line_name(own)
            lines[name] = lines.get(name, 0) + len(own)
            whole.update(name.to_bytes(8, "little", signed=True))
    plain = b"".join(words)
    chars = len(plain) if plain.isascii() else len(plain.decode("utf-8", "surrogatepass"))
    return [len(words), chars, len(SYMBOLS.findall(text)), repeated, repeated_words(words)], lines, whole.intdigest() - (1 << 63)


def judge_documents(
    docs: DataFrame,
    max_documents: int = 20,
    min_left: float = 0.5,
    min_words: int = 20,
    max_repeated: float = 0.3,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """One row per row of ``docs`` with its counts, the verdict of each rule, and ``kept``.

    A document fails ``base_failed`` with fewer than ``min_words`` words, or with
    more than ``max_repeated`` of them in runs of eight words that occur twice. A
    line is common when over ``max_documents`` different documents of the host
    have it. Documents whose lines are all equal count once, so that a text copied
    many times isn't taken for a frame; case, spacing and the values of numbers make
    no difference. A document is rejected when less than ``min_left`` of its words
    remain.

    Null texts have no words and fail. Null hosts are one host. Repeated rows get
    the same verdict each. Columns: doc_id, text_key, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, n_common_words, base_failed, kept.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        text_key(F.col(text)).alias("text_key"),
        F.concat(F.lit("="), F.col(host).cast("string")).alias("host"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("host", F.coalesce("host", F.lit("")))
    counts = ", ".join(f"{name} long" for name in COUNTS)
    schema = result_schema(rows, f"text_key long, host string, {counts}, version long, names array<long>, sizes array<long>")

    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [describe(t.as_py()) for t in batch.column(3)]
            counts = np.array([c for c, _, _ in found], "int64").T
            versions = pa.array([own for _, _, own in found], pa.int64())
            names, sizes = (pa.array([list(f(lines)) for _, lines, _ in found], pa.list_(pa.int64())) for f in (dict.keys, dict.values))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, counts), versions, names, sizes], names=schema.names)

    found = rows.mapInArrow(describe_all, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    lines = found.select("row", "host", F.explode(F.arrays_zip("names", "sizes")).alias("line")).select(
        "row", "host", F.col("line.names").alias("name"), F.col("line.sizes").alias("words")
    )
    common = (
        found.select("host", "version", F.explode("names").alias("name"))
        .distinct()
        .groupBy("host", "name")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > max_documents)
        .select("host", "name")
    )
    lost = lines.join(common, ["host", "name"]).groupBy("row").agg(F.sum("words").alias("n_common_words"))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        found.join(lost, "row", "left")
        .withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_words") - F.col("n_common_words") >= min_left * F.col("n_words")))
        .select("doc_id", "text_key", *COUNTS, "n_common_words", "base_failed", "kept")
    )
