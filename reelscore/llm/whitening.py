"""Whitening of embeddings by the covariance of their distinct vectors.

Vectors are rounded to a grid first, so that sums are exact and copies are
equal. Copies would pull the components towards themselves; each distinct
vector therefore counts once. Tasks add up matrices of one row and column per
dimension, and only such a matrix reaches the driver, however many vectors
there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscore.llm.eigen import eigen_refined

GRID = 256
FURTHEST = 1 << 32
LONGEST_DECIMAL = 10**38


def on_grid(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(vec_id, x): vectors in whole steps of 1/256, without those that have null or non-finite entries."""
    whole = F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    step = lambda c: F.greatest(F.least(F.floor(c.cast("double") * GRID), F.lit(FURTHEST)), F.lit(-FURTHEST))
    return vectors.where(whole).select(F.col(vec_id).alias("vec_id"), F.transform(embedding, step).alias("x"))


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of int64; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(lengths), width), "int64")
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def summed(fit: DataFrame, width: int, matrix_of: Callable[[np.ndarray], np.ndarray], rows: int, columns: int) -> np.ndarray:
    """Sum over all vectors of ``matrix_of(vectors)``, a ``rows`` x ``columns`` matrix.

    Each task adds up its own matrix and hands on its rows; equal rows of all
    tasks are then added where they meet, so no task holds more than one matrix.
    """
    schema = "line int, cells array<double>"

    def handed_on(lines: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if lines:
            cells = pa.array([v.tolist() for v in lines.values()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int32()), cells], names=["line", "cells"])

    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = matrix_of(as_matrix(batch.column(0), width))
                total = part if total is None else total + part
        yield from handed_on({} if total is None else dict(enumerate(total)))

    def add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                cells = cells.values.to_numpy()
                lines[line] = lines[line] + cells if line in lines else cells
        yield from handed_on(lines)

    found = np.zeros((rows, columns))
    for line, cells in fit.select("x").mapInArrow(add_vectors, schema).repartition("line").mapInArrow(add_lines, schema).collect():
        found[line] = cells
    return found


def exact_products(x: np.ndarray, by: np.ndarray) -> list[int]:
    """Row sums of ``x * by`` as whole numbers of any size."""
    largest = float(np.abs(x).max(initial=0)) * float(np.abs(by).max(initial=0)) * x.shape[1]
    if largest >= 2**62:
        x, by = x.astype(object), by.astype(object)
    return [int(v) for v in (x * by).sum(1)]


def whiten(
    vectors: DataFrame, components: int = 4, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Each vector's values on the largest principal components, scaled to unit variance.

    Vectors that are null or have null or non-finite entries are left out. The
    others are fitted as whole steps x = floor(256 * entry), at most 2^32 in
    size; ones shorter than the longest are filled up with zeros. Mean and
    covariance are those of the ``n`` distinct x. Components are unit
    eigenvectors, numbered from 1 by falling variance; those without variance
    (beyond rounding) are left out, so an empty table and one with a single
    distinct vector give no rows. Repeated rows and null ids are kept.

    Columns: vec_id, component, n, deviation (the exact squared distance of n * x
    from the sum of all distinct x; null beyond 38 digits), whitened, explained
    (the component's share of all variance) and identity_error (the largest entry
    of the whitened fit's covariance minus the identity matrix). Other columns of
    ``vectors`` are not read.
    """
    spark = vectors.sparkSession
    placed = on_grid(vectors, vec_id, embedding)
    fit = placed.select("x").distinct().checkpoint()
    n, width = fit.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    sums = np.zeros(width, "int64")
    for at, total in fit.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v")).collect():
        sums[at] = total
    centred = lambda x: (n * x - sums) / n
    covariance = summed(fit, width, lambda x: centred(x).T @ centred(x), width, width) / max(n, 1)
    values, axes = eigen_refined(covariance)
    varied = values[:components] > values.max(initial=0.0) * 1e-14 * max(width, 1)
    values, axes, all_variance = values[:components][varied], axes[:, :components][:, varied], np.trace(covariance)
    scale, k = axes / np.sqrt(values), len(values)

    project = lambda x: centred(x) @ scale
    error = float(np.abs(summed(fit, width, lambda x: project(x).T @ project(x), k, k) / max(n, 1) - np.eye(k)).max(initial=0.0)) if k else 0.0
    own_square = sum(int(s) ** 2 for s in sums)
    columns = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    schema = StructType([placed.schema["vec_id"], *StructType.fromDDL(columns).fields])

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = as_matrix(batch.column(1), width)
            far = [n * n * a - 2 * n * b + own_square for a, b in zip(exact_products(x, x), exact_products(x, sums))]
            far = pa.array([Decimal(v) if v < LONGEST_DECIMAL else None for v in far], pa.decimal128(38, 0))
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype="int32"), len(x))),
                    pa.array(np.full(len(row), n, "int64")),
                    far.take(pa.array(row)),
                    pa.array(project(x).ravel()),
                    pa.array(np.tile(values / all_variance, len(x))),
                    pa.array(np.full(len(row), error)),
                ],
                names=schema.names,
            )

    return placed.mapInArrow(whitened, schema) if k else spark.createDataFrame([], schema)
