"""Parquet and CSV readers and writers of analysis tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Scan a table that an earlier job wrote."""
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a job has written the table at ``path`` completely."""
    return path_exists(spark, f"{path}/_SUCCESS")


def write_parquet(df: DataFrame, path: str) -> str:
    """Save ``df`` as Parquet at ``path``, replacing the earlier output there.

    The earlier table goes before the new one is complete: after a stop, rerun
    the job.
    """
    df.write.mode("overwrite").parquet(path)
    return path


def _csv_ready(df: DataFrame) -> DataFrame:
    """Join array columns to text: CSV has no array type."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(field.name).cast("array<string>"), "|").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Export a report as CSV with a header line, replacing earlier output.

    ``single_file`` writes one part file; use it only for reports of bounded
    size (per tag or per genre), since the last stage then runs as one task.
    Quotes inside fields are doubled, as CSV readers expect.
    """
    out = _csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a CSV export with a header, typing its fields by ``schema``.

    Fields that fail to parse become NULL instead of failing the job. Only text
    can hold line breaks, so files of numbers alone are split over many tasks.
    """
    has_text = any(isinstance(field.dataType, T.StringType) for field in schema)
    return (
        spark.read.schema(schema)
        .option("multiLine", has_text)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\0")  # an empty field is NULL, "" is empty text
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_by_category(df: DataFrame, path: str, column: str = "category") -> str:
    """Save ``df`` partitioned by ``column``: one folder per value, replacing earlier output.

    No shuffle on the partition column: one category may hold a large share of
    the rows, and clustering by it would put that share in one task. Each task
    writes its own rows into the folders they belong to; readers that filter on
    the column then list only their folders.
    """
    df.write.mode("overwrite").partitionBy(column).parquet(path)
    return path


def read_partition(spark: SparkSession, path: str, column: str, value: str) -> DataFrame:
    """Rows of one partition value; Catalyst prunes the other folders."""
    return spark.read.parquet(path).where(F.col(column) == F.lit(value))


def read_tag_dictionary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Curated tag dictionary from a ``tag_id,tag`` CSV file with a header.

    Bytes that are not valid UTF-8 become U+FFFD, ids that do not parse drop
    out, and a line with one field gives a NULL name (ignored by the
    dictionary builder). Returns ``(tag_id, tag)`` rows for
    ``reelscore.operators.cleaning.tag_dictionary``.
    """
    raw = (
        spark.read.schema(T.StructType([T.StructField("tag_id", T.StringType()), T.StructField("tag", T.StringType())]))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    return raw.select(
        F.col("tag_id").try_cast("bigint").alias("tag_id"),
        F.make_valid_utf8(F.col("tag").cast("binary")).alias("tag"),
    ).where(F.col("tag_id").isNotNull())
