"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table that is written and
read again as the next stage's documents, with all columns that it has. Rows
with a null or empty text fail the quality rules; null ids and sources are kept
like others; an empty table gives an empty result. ``run`` does this for a
folder's documents table:

    python corpus_pipeline.py FOLDER
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm.documents import read_documents, rows_of
from reelscore.llm.exact_dedup import exact_duplicates
from reelscore.llm.jobs import tokenizer_file
from reelscore.llm.line_quality import judge_documents
from reelscore.llm.mixing import mix_sources, repeated_rows
from reelscore.llm.near_dedup import near_duplicates
from reelscore.llm.packing import pack_documents
from reelscore.session import output_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return rows_of(docs, judge_documents(docs).where("kept").select("doc_id", "text_key").distinct())


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return rows_of(docs, exact_duplicates(docs).where("kept"), one_each=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return rows_of(docs, near_duplicates(docs).where("kept"), one_each=True)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the weighted mix of sources begins it, in the mix's order."""
    return repeated_rows(docs, mix_sources(docs)[1])


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's table stays in the output folder."""
    docs, name = read_documents(spark, folder), uuid.uuid4().hex
    for i, (_, stage) in enumerate(STAGES):
        path = output_path(spark, "corpus", name, str(i))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("sequence_id").agg(F.sum("length").alias("tokens")).summary().show()
