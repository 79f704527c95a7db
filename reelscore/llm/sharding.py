"""Sharding on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_BITS = 14


def ring_owners(spark, n_shards: int, n_virtual: int) -> list[int]:
    """The shard that owns each cell of the ring: the next virtual node clockwise."""
    nodes = sorted(
        (r.cell, r.shard)
        for r in spark.range(n_shards * n_virtual)
        .select(F.expr(f"int(id div {n_virtual})").alias("shard"), _cell(F.xxhash64(F.lit("node"), "id")).alias("cell"))
        .collect()
    )
    cells = [c for c, _ in nodes]
    return [nodes[bisect.bisect_left(cells, c) % len(nodes)][1] for c in range(1 << RING_BITS)]


def _cell(hashed):
    return F.shiftrightunsigned(hashed, 64 - RING_BITS).cast("int")


def fill_shards(counts: dict[int, int], owners: list[int], n_shards: int) -> list[tuple[int, int, int, int]]:
    """Where the keys of each cell go: rows (cell, first key, shard, first slot).

    Shards hold one n-th of all keys, the first ones one more where it doesn't
    divide. A cell's keys go to its owner while that has room; the rest
    continues clockwise to the next shard that has room.
    """
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used, runs, waiting = [0] * n_shards, [], []

    def put(cell: int, first: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - used[shard])
        if n:
            runs.append((cell, first, shard, used[shard]))
            used[shard] += n
        return n

    for cell in sorted(counts):
        stay = put(cell, 0, counts[cell], owners[cell])
        if stay < counts[cell]:
            waiting.append((cell, stay))
    for cell, first in waiting:
        at = cell
        while first < counts[cell]:
            at = (at + 1) % len(owners)
            first += put(cell, first, counts[cell] - first, owners[at])
    return runs


def assign_shards(
    docs: DataFrame, n_shards: int = 8, n_virtual: int = 64, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Put every row into a shard so that the shards' row counts differ by one at most.

    A row's place on the ring is the hash of its id. The ring has 16,384 cells,
    whatever the table's size; only the number of rows in each is gathered to
    decide which runs of keys overflow. With one more shard, the rows that its
    virtual nodes take over move, and the overflow that this frees or causes.

    Columns: doc_id, size (UTF-8 bytes of the text plus 1, null text: 1),
    text_crc32, shard, slot (gapless from 0 in each shard). Null ids share a
    place on the ring; repeated rows get slots of their own. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    place = F.xxhash64(F.lit("key"), F.col(doc_id))
    counts = {r.cell: r["count"] for r in docs.select(_cell(place).alias("cell")).groupBy("cell").count().collect()}
    owners = ring_owners(spark, n_shards, n_virtual)
    runs = spark.createDataFrame(
        fill_shards(counts, owners, n_shards), "cell int, first_key long, shard int, first_slot long"
    )
    runs = runs.groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("first_key", "shard", "first_slot"))).alias("runs"))
    raw = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw.cast("binary")).alias("text_crc32"),
        place.alias("place"),
        _cell(place).alias("cell"),
    )
    in_cell = Window.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")
    run = F.element_at(F.filter("runs", lambda r: r["first_key"] <= F.col("key")), -1)
    return (
        rows.withColumn("key", F.row_number().over(in_cell).cast("long") - 1)
        .join(F.broadcast(runs), "cell")  # a row for each cell of the ring at most
        .withColumn("run", run)
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.col("run.shard").alias("shard"),
            (F.col("run.first_slot") + F.col("key") - F.col("run.first_key")).alias("slot"),
        )
    )
