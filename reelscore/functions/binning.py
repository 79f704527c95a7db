"""Histogram binning with left-open bins ``(lo, hi]``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_edges(edges: Sequence[float]) -> list[float]:
    values = [float(e) for e in edges]
    if len(values) < 2:
        raise ValueError("at least two bin edges are needed")
    if any(b <= a for a, b in zip(values, values[1:])):
        raise ValueError("bin edges must increase strictly")
    return values


def left_open_bin(value: Column | str, edges: Sequence[float]) -> Column:
    """1-based bin number of ``value`` for bins ``(edges[b-1], edges[b]]``.

    The result is the number of edges strictly below the value, so values at
    or below the lowest edge give 0 and values above the highest give
    ``len(edges)``; both are outside every bin. NULL gives 0.

    The edges are a short parameter list, so the bin is a CASE chain over
    literals, which stays inside whole-stage generated code.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    values = check_edges(edges)
    expr = F.when(v.isNull() | (v <= F.lit(values[0])), F.lit(0))
    for b, hi in enumerate(values[1:], start=1):
        expr = expr.when(v <= F.lit(hi), F.lit(b))
    return expr.otherwise(F.lit(len(values)))


def bins_frame(spark: SparkSession, edges: Sequence[float], lo: str = "lo", hi: str = "hi") -> DataFrame:
    """One row per bin with its 1-based number and bounds; sized by the edges."""
    values = check_edges(edges)
    rows = [(i + 1, values[i], values[i + 1]) for i in range(len(values) - 1)]
    schema = T.StructType(
        [
            T.StructField("bin", T.IntegerType(), False),
            T.StructField(lo, T.DoubleType(), False),
            T.StructField(hi, T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)
