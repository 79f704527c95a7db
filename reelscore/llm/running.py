"""Running totals over a total order, without sending a group through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_start(
    rows: DataFrame, group: list[str], bucket: str, order: list[str], value: Column, start: str = "start"
) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the rows of the group that come earlier.

    The order within a group is (``bucket``, ``order``). Rows are summed per
    bucket first; only those few sums are accumulated along the whole group,
    so a group that holds most rows is spread over as many tasks as it has
    buckets. ``group`` and ``bucket`` must not be null.
    """
    keys = [*group, bucket]
    rows = rows.withColumn("_value", value.cast("long"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(*keys)
        .agg(F.sum("_value").alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn("_within", F.sum("_value").over(within) - F.col("_value"))
        .join(before, keys)
        .withColumn(start, F.col("_before") + F.col("_within"))
        .drop("_value", "_within", "_before")
    )
