"""Named jobs over a folder that holds the documents table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm import conversations, exact_dedup, licenses, line_quality, lm_scoring, mixing, near_dedup, packing, secrets, sharding, suffix_dedup, toxicity, whitening
from reelscore.llm.documents import read_documents


def tokenizer_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one that stays."""
    found = exact_dedup.exact_duplicates(read_documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(read_documents(spark, folder), tokenizer_file(), with_ids=False)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states, with the sentences that say so."""
    return licenses.find_licenses(read_documents(spark, folder)).drop("text_key")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of eight and its place there."""
    return sharding.assign_shards(read_documents(spark, folder), 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets and linked credential parts in each document, as counts and positions."""
    found = secrets.find_secrets(read_documents(spark, folder))
    strong = secrets.KINDS[:3]

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{k}") for k in strong],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*strong))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality counts and whether it is kept."""
    return line_quality.judge_documents(read_documents(spark, folder)).drop("text_key")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes of each document, and where it first does."""
    return mixing.words_taken(*mixing.mix_sources(read_documents(spark, folder))).select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same word shingles."""
    found = near_dedup.near_duplicates(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one has, in passages of 50 bytes or more."""
    found = suffix_dedup.remove_repeats(read_documents(spark, folder), with_rest=False)
    return found.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.col("rest_sha256").alias("kept_sha256")
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each text by a model that learns from six documents in seven."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = lm_scoring.score_texts(read_documents(spark, folder), ~held_out, tokenizer_file())
    return found.select(
        "doc_id", (~F.col("learnt_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's values on the four components of largest variance, scaled to unit variance.

    ``deviation`` is null where it does not fit a long.
    """
    found = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns``, its cheapest repair, and a hash of the repaired text."""
    repaired, report = conversations.repair_conversations(turns)
    hashes = conversations.conversation_hashes(repaired).withColumnRenamed("conv_id", "own")
    return report.join(hashes, report.conv_id.eqNullSafe(hashes.own), "left").select(
        *report.columns, F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each text is toxic, by a model that learns from three quarters of the labelled documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    found = toxicity.score_toxicity(docs, toxicity.learn(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
