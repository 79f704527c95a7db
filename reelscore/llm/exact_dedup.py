"""Exact deduplication by content-defined chunk recipes.

Every text is cut where its own characters say so, and each distinct chunk
gets one identifier. A document is then the ordered list of its chunks'
identifiers, its recipe, and two documents are equal when their recipes are.
Texts leave the scan only as digests, so a long document is never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.documents import text_key

WHITE_SPACE = " \t\n\x0b\x0c\r"

# A chunk has 2,048 characters at least and ends after a sentence mark that
# follows one of a few letters, or after 16,384 characters.
CHUNK = r"(?s).{2048,16384}?(?:[dghmty][.!?,;]|\z)|.{1,16384}"


def chunk_recipes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its chunks' digests in order, written to the checkpoint folder.

    ``row`` numbers the rows. The table is written once so that the numbers
    stay the same when a lost executor's work is repeated.
    """
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .select(
            "doc_id",
            text_key(F.col("text")).alias("text_key"),
            F.char_length("text").cast("long").alias("n_points"),
            F.translate("text", WHITE_SPACE, "").alias("plain"),
        )
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "text_key",
            "n_points",
            F.sha2("plain", 256).alias("text_sha256"),
            F.transform(
                F.regexp_extract_all("plain", F.lit(CHUNK), F.lit(0)), lambda c: F.unhex(F.sha2(c, 256))
            ).alias("chunks"),
        )
        .checkpoint()
    )


def chunk_identifiers(recipes: DataFrame) -> DataFrame:
    """Each distinct chunk once, with the number of its first place as its identifier.

    Two chunks share an identifier only if all 256 bits of their digests agree.
    Equal chunks are combined before the shuffle, so a passage in a third of
    all documents costs one row per task.
    """
    return (
        recipes.select(F.explode("chunks").alias("chunk"))
        .withColumn("place", F.monotonically_increasing_id())
        .groupBy("chunk")
        .agg(F.min("place").alias("chunk_id"))
    )


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its group of equal texts and whether it stays.

    Texts are equal when they agree without ASCII white space; null counts as
    empty, and all empty texts are one group. The row with the most characters
    stays, then the smallest id, null ids last; of wholly equal rows one stays.
    Columns: doc_id, keep_id, group_size, kept, text_sha256, text_key. Other
    columns of ``docs`` are not read. An empty table gives an empty result.
    """
    recipes = chunk_recipes(docs, doc_id, text)
    lists = (
        recipes.select("row", "doc_id", "text_key", "n_points", "text_sha256", F.posexplode_outer("chunks").alias("pos", "chunk"))
        .join(chunk_identifiers(recipes), "chunk", "left")
        .groupBy("row")
        .agg(
            *[F.first(c).alias(c) for c in ("doc_id", "text_key", "n_points", "text_sha256")],
            F.array_sort(F.collect_list(F.struct("pos", "chunk_id"))).getField("chunk_id").alias("recipe"),
        )
    )
    best = F.min(F.struct(-F.col("n_points"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row")))
    groups = lists.groupBy("recipe").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
    return lists.join(groups, "recipe").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
        "text_key",
    )
