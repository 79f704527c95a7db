"""Turning scores into percentage allocations of an investment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.scoring import excess_over
from reelscore.operators.common import attach_row


def share_of_total(df: DataFrame, value: str, out: str = "allocation") -> DataFrame:
    """``out = value / sum(value) * 100``; NULL for every row when the sum is 0.

    The total is a one-row aggregate of ``df`` attached to its rows, so it
    stays in the plan: no action, no driver round trip, and the input of
    ``df`` is computed once.
    """
    total = df.agg(F.sum(value).alias("__total"))
    shared = attach_row(df, total)
    return shared.withColumn(out, F.try_divide(F.col(value), F.col("__total")) * F.lit(100.0)).drop("__total")


def select_at_or_above(
    df: DataFrame, by: str, threshold: float, key: str = "tag_id", exclude: Sequence[int] = ()
) -> DataFrame:
    """Rows whose ``by`` is at or above ``threshold``, minus excluded keys.

    NULL values fail the test.
    """
    cond = F.col(by) >= F.lit(float(threshold))
    if exclude:
        cond = cond & ~F.col(key).isin(*[int(x) for x in exclude])
    return df.where(cond)


def allocate_over_threshold(
    df: DataFrame, by: str, threshold: float, key: str = "tag_id", exclude: Sequence[int] = ()
) -> DataFrame:
    """Keep rows at or above ``threshold`` and split 100% by their excess.

    ``excess = (by - threshold) / threshold * 100``, so a row exactly at the
    threshold stays with 0; ``allocation`` is each excess as a share of the
    total. No kept row gives no rows. Ordered by allocation, largest first,
    ties by ``key``.
    """
    kept = select_at_or_above(df, by, threshold, key, exclude).withColumn("excess", excess_over(by, threshold))
    return share_of_total(kept, "excess").orderBy(F.desc_nulls_last("allocation"), F.asc(key))


def top_k(df: DataFrame, by: str, key: str, k: int | None = None) -> DataFrame:
    """Sort by ``by`` descending, ties by ``key``; keep the first ``k`` if given.

    With ``k`` Spark runs a distributed top-k (each task keeps ``k`` rows).
    """
    out = df.orderBy(F.desc_nulls_last(by), F.asc(key))
    return out.limit(int(k)) if k is not None else out
