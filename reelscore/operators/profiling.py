"""Profiling summaries: extremes, counts per period and key, samples and series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.time import ntz_to_epoch_ms, period_start

# ASCII white space: space, tab, newline, carriage return, form feed and
# vertical tab. Words are the non-empty pieces between runs of it.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"


def earliest_timestamp(df: DataFrame, ts: str = "ts") -> DataFrame:
    """One row: the minimum of ``ts``."""
    return df.agg(F.min(ts).alias(f"earliest_{ts}"))


def yearly_counts(df: DataFrame, value: str, out: str, ts: str = "ts") -> DataFrame:
    """Non-null ``value`` count per calendar year of ``ts``, ascending."""
    return df.groupBy(F.year(ts).alias("year")).agg(F.count(value).alias(out)).orderBy("year")


def key_frequency(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Rows per key, most frequent first, ties by key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out)).orderBy(F.desc(out), F.asc(key))


def word_count(df: DataFrame, text: str) -> DataFrame:
    """Occurrences of each lower-case word of ``text``, split at ASCII white space."""
    words = df.where(F.col(text).isNotNull()).select(
        F.explode(F.split(F.lower(text), ASCII_WHITESPACE_RUN)).alias("word")
    )
    return words.where(F.col("word") != F.lit("")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def per_period(df: DataFrame, unit: str = "month", value: str = "rating", ts: str = "ts") -> DataFrame:
    """Count and mean of ``value`` per calendar period of ``ts``, in time order."""
    return (
        df.groupBy(period_start(ts, unit).alias("period"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(value).alias("avg_rating"))
        .orderBy("period")
    )


def with_epoch_ms(df: DataFrame, ts: str = "ts") -> DataFrame:
    return df.withColumn("epoch_ms", ntz_to_epoch_ms(ts))


def first_by_time(df: DataFrame, n: int = 100, ts: str = "ts", keys: tuple = ("user_id", "movie_id", "rating")) -> DataFrame:
    """The first ``n`` rows by time, ties by ``keys``; a distributed top-k."""
    return df.orderBy(F.asc(ts), *[F.asc(k) for k in keys]).limit(int(n))


def sample_rows(
    df: DataFrame,
    fraction: float = 0.5,
    limit: int | None = 10000,
    seed: int = 0,
    key: str | list[str] | None = None,
) -> DataFrame:
    """Bernoulli sample of ``fraction``, then at most ``limit`` of the sampled rows.

    Each row draws a uniform number, a hash of the seed, its columns and its
    number among equal rows, and is kept when it is below ``fraction``. The cap
    keeps the rows with the smallest draws (a distributed top-k), which is a
    uniform choice among the sampled rows. The same seed and input give the same
    rows whatever the partitioning.

    With ``key`` only the key columns are hashed, by a digest that other engines
    have too (rows with equal keys are kept or dropped together).
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    columns = [F.col(f"`{c}`") for c in df.columns]
    if key is None:
        copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        df = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies")
        draw = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), *columns, "_copy"), 11) / F.lit(float(2**53))
    else:
        keys = [key] if isinstance(key, str) else list(key)
        text = F.concat_ws("\u0001", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
        draw = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(2**32))
    drawn = df.withColumn("_u", draw).where(F.col("_u") < F.lit(float(fraction)))
    if limit is not None:
        drawn = drawn.orderBy("_u", *columns).limit(int(limit))
    return drawn.drop("_u", "_copy")
