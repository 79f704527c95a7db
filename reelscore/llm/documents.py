"""The documents table and how decisions about its rows are applied to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# ASCII white space; everything between two runs of it is a word.
SPACE = r"\x09-\x0D\x20"
WORD = rf"[^{SPACE}]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def result_schema(rows: DataFrame, columns: str) -> StructType:
    """The document id as ``rows`` has it, and then ``columns`` in DDL."""
    return StructType([rows.schema["doc_id"], *StructType.fromDDL(columns).fields])


def text_key(text: Column) -> Column:
    """64-bit key of a text; with the document id it names a row's content."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one, so that no name of theirs meets a helper column's."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])


def columns_of(docs: DataFrame, rows: DataFrame, row: str = "row") -> DataFrame:
    """The columns of ``docs`` again, out of :func:`whole_row`."""
    return rows.select(*[F.col(row).getField(c).alias(c) for c in docs.columns])


def rows_of(docs: DataFrame, chosen: DataFrame, doc_id: str = "doc_id", text: str = "text", one_each: bool = False) -> DataFrame:
    """The rows of ``docs`` whose (id, text key) is in ``chosen``, with the columns of ``docs``.

    ``chosen`` has the columns ``doc_id`` and ``text_key``, each pair once.
    Null ids match null ids. With ``one_each``, repeated rows with the same id
    and text leave one row.
    """
    # Null ids are equal inside a struct, so the join deals rows out by the very columns
    # that the window needs, and whole texts are shuffled once.
    rows = docs.select(whole_row(docs).alias("row"), F.struct(F.col(doc_id).alias("id")).alias("id"), text_key(F.col(text)).alias("key"))
    chosen = chosen.select(F.struct(F.col("doc_id").alias("id")).alias("chosen_id"), F.col("text_key").alias("chosen_key"))
    found = rows.join(chosen, (F.col("key") == F.col("chosen_key")) & (F.col("id") == F.col("chosen_id")), "left_semi")
    if one_each:
        same = Window.partitionBy("key", "id").orderBy(F.lit(0))
        found = found.withColumn("copy", F.row_number().over(same)).where("copy = 1")
    return columns_of(docs, found)
