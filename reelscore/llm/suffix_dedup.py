"""Removal of passages that an earlier document has, by refining suffix buckets.

A passage counts from ``length`` bytes on. Every run of so many bytes has a least
16-byte hash, equal in all documents that have the run; neighbouring runs mostly
share theirs. These least hashes, one for about 19 bytes of text, tell which parts of
a document can occur elsewhere. Only these parts are brought together, by hash,
and there their suffixes are sorted as far as ``length`` bytes: they start in
buckets of equal 8-byte beginnings, and each round refines a bucket by the
buckets of the suffixes that start later in the text, which the round before has
refined, so that the sorted length doubles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.documents import result_schema, text_key
from reelscore.llm.storage import shuffles_dropped

GRAM = 16
FIRST = 8
BLOCK = 1 << 16  # bytes sorted at a time; sorting slows down beyond the processor's cache
LAST_ID = (1 << 63) - 1


def least_hashes(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring starts whose ``length`` bytes have the same least hash: hash, first start, last start."""
    if len(raw) < length:
        return np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0, "int64")
    hashes = (raw.astype("u8") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    width = 1
    while width < GRAM:
        hashes ^= hashes >> np.uint64(31)
        hashes = hashes[:-width] * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    width, window = 1, length - GRAM + 1
    while width < window:
        step = min(width, window - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[first].view("int64"), first, np.append(first[1:], len(hashes)) - 1


def suffix_buckets(text: np.ndarray, length: int) -> np.ndarray:
    """For each start in ``text``, the bucket of its first ``length`` bytes (8 at least)."""
    width = 1
    buckets = text.astype("u8")
    while width < FIRST:
        buckets = (buckets[:-width] << np.uint64(8 * width)) | buckets[width:]
        width *= 2
    buckets = np.unique(buckets, return_inverse=True)[1]
    while width < length:
        step = min(width, length - width)
        later = buckets[step:]
        buckets = np.unique(buckets[: len(later)] * (int(later.max()) + 1) + later, return_inverse=True)[1]
        width += step
    return buckets


def earlier_starts(text: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts in parts, which follow each other in ``text``, whose ``length`` bytes also stand in a part with a smaller owner.

    Returns the number of the part and the place in it for each such start.
    """
    counts = sizes - length + 1
    part = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts)
    buckets = suffix_buckets(text, length)[place + np.repeat(np.cumsum(sizes) - sizes, counts)]
    least = np.full(int(buckets.max()) + 1, LAST_ID)
    np.minimum.at(least, buckets, owners[part])
    repeated = least[buckets] < owners[part]
    return part[repeated], place[repeated]


class Part:
    """Columns of the parts that travel: where a part stands, and its bytes if it is still to be compared."""

    columns = "hash long, owner long, text_key long, start long, end long, part binary"
    schema = pa.schema([*((name, pa.int64()) for name in ["hash", "owner", "text_key", "start", "end"]), ("part", pa.binary())])
    places = ["owner", "text_key", "start", "end"]


def repeats_known(parts: pa.Table) -> np.ndarray:
    """Which parts are equal to one of a smaller owner, and so repeated as a whole."""
    owner = parts["owner"].to_numpy()
    same = parts["part"].combine_chunks().dictionary_encode().indices.to_numpy()
    least = np.full(len(owner), LAST_ID)
    np.minimum.at(least, same, owner)
    return owner > least[same]


def compared(parts: pa.Table, length: int) -> Iterator[pa.Table]:
    """The ranges of ``parts`` that a part of the same hash and a smaller owner has, some hashes at a time."""
    parts = parts.sort_by("hash")
    hashes, owners = parts["hash"].to_numpy(), parts["owner"].to_numpy()
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, "int64")
    if not len(first):
        return
    several = np.minimum.reduceat(owners, first) < np.maximum.reduceat(owners, first)
    parts = parts.filter(pa.array(np.repeat(several, np.diff(np.append(first, len(hashes))))))
    hashes, sizes = parts["hash"].to_numpy(), pa.compute.binary_length(parts["part"]).to_numpy().astype("int64")
    ends, bytes_to = np.append(np.flatnonzero(hashes[1:] != hashes[:-1]) + 1, len(hashes)), np.cumsum(sizes)
    at = 0
    while at < len(hashes):
        full = np.searchsorted(bytes_to, bytes_to[at] + BLOCK)
        to = int(ends[min(np.searchsorted(ends, max(full, at + 1)), len(ends) - 1)])
        some = parts.slice(at, to - at)
        text = np.frombuffer(b"".join(some["part"].to_pylist()), "u1")
        part, place = earlier_starts(text, sizes[at:to], some["owner"].to_numpy(), length)
        if len(part):
            cut = (part[1:] != part[:-1]) | (place[1:] != place[:-1] + 1)
            run, last = np.append(True, cut), np.append(cut, True)
            own = some.select(Part.places).take(pa.array(part[run]))
            start = own["start"].to_numpy()
            yield pa.table([own["owner"], own["text_key"], start + place[run], start + place[last] + length], names=Part.places)
        at = to


def whole_copies(rows: DataFrame) -> DataFrame:
    """(owner, text_key, size, copy): whether an earlier document has the same text."""
    digests = rows.select("owner", "text_key", F.octet_length("raw").alias("size"), F.sha2("raw", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("owner").alias("first"))
    return digests.join(firsts, "digest").select("owner", "text_key", "size", (F.col("owner") > F.col("first")).alias("copy"))


def in_several(hashes: DataFrame) -> DataFrame:
    """The rows (hash, owner) whose hash has two owners or more."""
    hashes = hashes.repartition("hash")  # one shuffle for the count and the join, so the hashes are made once
    several = hashes.groupBy("hash").agg(F.min("owner").alias("a"), F.max("owner").alias("b")).where("a < b")
    return hashes.join(several.select("hash"), "hash")


def shared_hashes(rows: DataFrame, copies: DataFrame, length: int) -> DataFrame:
    """(owner, hashes): of each document's least hashes, those that other texts have too.

    Of equal texts only the first document counts; the others are settled.
    """

    def hashes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(least_hashes(np.frombuffer(t.as_buffer(), "u1"), length)[0]) if len(t.as_buffer()) else np.zeros(0, "int64") for t in batch.column(2)]
            if found:
                owners = np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(owners)], names=["hash", "owner"])

    shared = in_several(rows.mapInArrow(hashes_of, "hash long, owner long")).checkpoint()
    firsts = shared.join(copies.where("not copy").select("owner").distinct(), "owner")
    return in_several(firsts).groupBy("owner").agg(F.collect_set("hash").alias("hashes"))


def repeated_ranges(rows: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """(owner, text_key, ranges): byte ranges of each document that an earlier one has."""

    def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, parts = [np.zeros((4, 0), "int64")], []
            for nth, (text, wanted) in enumerate(zip(batch.column(2), batch.column(3))):
                raw = text.as_py()
                hashes, first, last = least_hashes(np.frombuffer(raw, "u1"), length)
                chosen = np.isin(hashes, wanted.values.to_numpy())
                start, end = first[chosen], last[chosen] + length
                found.append(np.stack([hashes[chosen], np.full(len(start), nth), start, end]))
                parts += [raw[a:b] for a, b in zip(start.tolist(), end.tolist())]
            hashes, nth, start, end = np.concatenate(found, axis=1)
            owner, key = (batch.column(i).to_numpy()[nth] for i in (0, 1))
            rows = pa.table([hashes, owner, key, start, end, pa.array(parts, pa.binary())], schema=Part.schema)
            known = pa.array(repeats_known(rows))
            none = pa.nulls(len(rows), pa.binary())
            yield from rows.set_column(5, "part", pa.compute.if_else(known, none, rows["part"])).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [Part.schema.empty_table()]
        for batch in batches:
            rows = pa.Table.from_batches([batch]).cast(Part.schema)
            known = pa.compute.is_null(rows["part"])
            yield from rows.filter(known).select(Part.places).to_batches()
            waiting.append(rows.filter(pa.compute.invert(known)))
        rows = pa.concat_tables(waiting)
        known = repeats_known(rows)
        yield from rows.filter(pa.array(known)).select(Part.places).to_batches()
        for ranges in compared(rows.filter(pa.array(~known)), length):
            yield from ranges.to_batches()

    parts = rows.join(shared, "owner").select("owner", "text_key", "raw", "hashes").mapInArrow(parts_of, Part.columns)
    ranges = parts.repartition("hash").mapInArrow(compare, "owner long, text_key long, start long, end long")
    return ranges.groupBy("owner", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def remove_repeats(docs: DataFrame, length: int = 50, with_rest: bool = True, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` without the bytes that an earlier document has.

    A byte goes if it lies in ``length`` bytes that also start in a document with
    a smaller id; both are judged on the whole input. Ids are whole numbers, and
    a null id comes last; rows with the same id are not earlier than each other.
    Null texts count as empty. Columns: doc_id, n_bytes, n_removed, spans (start
    and end of each removed run, in bytes), rest_sha256 and, if ``with_rest``,
    rest, the remaining bytes. ``length`` is 17 at least.

    A task compares the parts of one shuffle partition in memory, so
    spark.sql.shuffle.partitions should leave some tens of megabytes for each.
    """
    spark = docs.sparkSession
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("owner"), text_key(F.col(text)).alias("text_key"), raw.alias("raw"), F.col(doc_id).alias("doc_id")
    )
    with shuffles_dropped(spark):
        copies = whole_copies(rows).checkpoint()
        shared = shared_hashes(rows.select("owner", "text_key", "raw"), copies, length).checkpoint()
        whole = copies.where(F.col("copy") & (F.col("size") >= length)).select(
            "owner", "text_key", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end"))).alias("ranges")
        )
        ranges = repeated_ranges(rows, shared, length).unionByName(whole)
        ranges = ranges.groupBy("owner", "text_key").agg(F.flatten(F.collect_set("ranges")).alias("ranges")).checkpoint()
    found = rows.join(ranges, ["owner", "text_key"], "left").select("doc_id", "raw", "ranges")
    schema = result_schema(
        found, "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, rest_sha256 string" + ", rest binary" * with_rest
    )
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, digests, rests = [], [], [], [], []
            for raw, ranges in zip(batch.column(1), batch.column(2)):
                raw, runs = raw.as_py(), []
                for r in sorted((r["start"], r["end"]) for r in ranges.as_py() or []):
                    if runs and r[0] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], r[1])
                    else:
                        runs.append({"start": r[0], "end": r[1]})
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(raw)]
                rest = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
                sizes.append(len(raw))
                removed.append(len(raw) - len(rest))
                spans.append(runs)
                digests.append(hashlib.sha256(rest).hexdigest())
                rests.append(rest)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(rests, pa.binary())] * with_rest, names=schema.names)

    return found.mapInArrow(cut, schema)
