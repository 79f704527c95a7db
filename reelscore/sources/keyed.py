"""A keyed table kept as a log of merged batches.

A merge writes its rows to a folder of their own and touches nothing else, so
its cost follows the batch and all tasks write at once. Readers bring the
committed batches down to one row per key. After ``SNAPSHOT_EVERY`` batches the
reduced table is written as a snapshot, which later reads start from.

A stop at any point leaves at most one folder without its success marker.
Readers skip it and the next attempt replaces it: no merged row is lost. One
job at a time may merge into a table.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "__batch"
SNAPSHOT_EVERY = 32

Reducer = Callable[[DataFrame], DataFrame]


def committed(spark: SparkSession, path: str, kind: str) -> list[int]:
    """Numbers of the complete ``kind=N`` folders below ``path``, smallest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in found or [])


def newest_by_key(*keys: str) -> Reducer:
    """A reducer that keeps each key's row of the last batch that has one."""

    def reduce(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*keys, BATCH)]
        newest = F.max(F.struct(BATCH, *values)).alias("r")
        return rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])

    return reduce


def read_keyed(spark: SparkSession, path: str, schema: StructType | str, reduce: Reducer) -> DataFrame:
    """The table with one row per key; empty if no batch was merged yet."""
    snapshots = committed(spark, path, "snapshot")[-1:]
    later = [i for i in committed(spark, path, "batch") if not snapshots or i > snapshots[0]]
    folders = [(i, f"{path}/snapshot={i}") for i in snapshots] + [(i, f"{path}/batch={i}") for i in later]
    if not folders:
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(schema).parquet(folder).withColumn(BATCH, F.lit(i)) for i, folder in folders]
    return reduce(functools.reduce(DataFrame.unionByName, parts))


def merge_batch(spark: SparkSession, path: str, batch: DataFrame, reduce: Reducer, number: int | None = None) -> None:
    """Add ``batch`` to the table at ``path``.

    ``number`` names the batch: one that was merged before is left alone, so a
    retry changes nothing. Without it the batch comes after all earlier ones.
    ``reduce`` must be the reducer that readers use.
    """
    done, snapshots = committed(spark, path, "batch"), committed(spark, path, "snapshot")
    if number is None:
        number = max([-1, *done, *snapshots]) + 1
    if number not in done:
        batch.write.mode("overwrite").parquet(f"{path}/batch={number}")
    if number - max([-1, *snapshots]) >= SNAPSHOT_EVERY:
        read_keyed(spark, path, batch.schema, reduce).write.mode("overwrite").parquet(f"{path}/snapshot={number}")


def merge_all(
    spark: SparkSession, path: str, batches: Sequence[DataFrame], reduce: Reducer
) -> DataFrame:
    """Merge ``batches`` one after another and return the table."""
    for batch in batches:
        merge_batch(spark, path, batch, reduce)
    return read_keyed(spark, path, batches[0].schema, reduce)
