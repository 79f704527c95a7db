"""Mixing sources to target weights along a low-discrepancy schedule.

The schedule has 2^m slots. Slot k stands at the van der Corput point of k, its
bits reversed, and belongs to the source whose share of the unit interval holds
that point; every stretch of the schedule so has each source in near its share.
A source's documents are shuffled and cut into blocks of equal length, and its
n-th slot takes its n-th block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.llm.documents import WORD, columns_of, text_key, whole_row
from reelscore.llm.running import with_running_start

SOURCE = ["no_source", "source"]
SLOTS_AT_ONCE = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """Words to take from each source, from rows (no_source, source, size).

    Sources in code point order, null last, get ``weights`` in turn. A target
    stops at ``most_repeats`` times the source's size, and the excess is shared
    among the others by weight: with sources in order of size / weight, those up
    to some place are full and the rest share what is left.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(*SOURCE)) - 1
    filling = every.orderBy("full_at", *SOURCE)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.groupBy(*SOURCE)
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * float(most_repeats))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(every) * float(share))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        # The level at the first source that isn't full holds for all that follow.
        .withColumn("level", F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(every)["level"])
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select(*SOURCE, "source_size", "target")
    )


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """Slots of the schedule: (source, block, slot), and the source's words per block."""
    line = Window.partitionBy(F.lit(0)).orderBy(*SOURCE)
    total = F.sum("target").over(Window.partitionBy(F.lit(0)))
    shares = (
        targets.withColumn("words", F.round("target").cast("long"))
        .where("words > 0")
        .withColumn("bits", F.greatest(F.lit(1), F.ceil(F.log2(total / block_words))).cast("int"))
        .withColumn("slots", F.pow(F.lit(2.0), F.col("bits")))
        .withColumn("to", F.least(F.col("slots"), F.round(F.sum("target").over(line) / total * F.col("slots"))).cast("long"))
        .withColumn("from", F.coalesce(F.lag("to").over(line), F.lit(0)))
        # A source too small for a slot of its own shares its neighbour's.
        .withColumn("from", F.least("from", F.col("to") - 1, F.col("slots").cast("long") - 1))
        .withColumn("from", F.greatest(F.lit(0), "from"))
        .withColumn("to", F.greatest("to", F.col("from") + 1))
        .withColumn("per_block", F.ceil(F.col("words") / (F.col("to") - F.col("from"))).cast("long"))
        .select(*SOURCE, "source_size", "words", "per_block", "bits", "from", "to")
    )
    points = (
        shares.withColumn("first", F.explode(F.sequence("from", F.col("to") - 1, F.lit(SLOTS_AT_ONCE))))
        .repartition(*SOURCE, "first")
        .withColumn("point", F.explode(F.sequence("first", F.least("to", F.col("first") + SLOTS_AT_ONCE) - 1)))
        .withColumn("slot", F.expr("cast(conv(reverse(lpad(bin(point), bits, '0')), 2, 10) as bigint)"))
        .withColumn("part", F.expr("shiftright(slot, greatest(0, bits - 12))"))
        .select(*SOURCE, "slot", "part")
    )
    slots = with_running_start(points, SOURCE, "part", ["slot"], F.lit(1), "block").drop("part")
    return shares.drop("bits", "from", "to"), slots


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 1024,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The mix as (documents, pieces).

    documents: one row per row of ``docs`` with doc_id, text_key, size (words),
    source_size, target and the row's ``place`` in its source's shuffled order.
    pieces: what the mix takes, in the order of ``slot``: (no_source, source,
    place, round, start, words); a round is one pass over a source.

    A source is read from its start, again and again up to ``most_repeats``
    times, until its target is reached. Null sources are one source; null and
    empty texts have size 0 and are never taken; repeated rows count each. The
    order depends on ``seed`` and the rows alone, so reruns agree.
    """
    rows = (
        docs.select(
            F.col(doc_id).alias("doc_id"),
            text_key(F.col(text)).alias("text_key"),
            F.col(source).isNull().alias("no_source"),
            F.coalesce(F.col(source), F.lit("")).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key"))
        .withColumn("part", F.shiftrightunsigned("draw", 52))
        .checkpoint()
    )
    order = ["draw", "doc_id", "text_key"]
    targets = source_targets(rows, weights, share, most_repeats)
    shares, slots = schedule(targets, block_words)
    # Places number the rows; starts count the words before them.
    places = Window.partitionBy(*SOURCE, "part").orderBy(*order)
    placed = with_running_start(rows.withColumn("nth", F.row_number().over(places)), SOURCE, "part", order, F.col("size"))
    placed = placed.withColumn("place", F.struct("part", "nth"))
    documents = placed.join(targets, SOURCE).select(
        "doc_id", "text_key", "size", "source_size", "target", *SOURCE, "place"
    )
    end = F.least(F.col("start") + F.col("size"), "words")
    blocks = (
        placed.where("size > 0")
        .join(shares, SOURCE)
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
        .withColumn("start", F.col("start") + F.col("round") * F.col("source_size"))
        .where("start < words")
        .withColumn("end", end)
        .withColumn("block", F.explode(F.sequence(F.expr("start div per_block"), F.expr("(end - 1) div per_block"))))
        .withColumn("from", F.greatest("start", F.col("block") * F.col("per_block")))
        .withColumn("to", F.least("end", (F.col("block") + 1) * F.col("per_block")))
    )
    pieces = blocks.join(slots, [*SOURCE, "block"]).select(
        *SOURCE,
        "place",
        "doc_id",
        "text_key",
        "slot",
        "round",
        (F.col("from") - F.col("start")).alias("start"),
        (F.col("to") - F.col("from")).alias("words"),
    )
    return documents, pieces


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """``documents`` with ``taken``, the words that the mix takes of each, repeats counted, and ``first_slot``.

    ``first_slot`` is the first slot of the schedule that takes some of the document, or null.
    """
    keys = [*SOURCE, "place"]
    taken = pieces.groupBy(*keys).agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return documents.join(taken, keys, "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def repeated_rows(docs: DataFrame, pieces: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` each time the mix begins them, in the order of the schedule, with the columns of ``docs``.

    Whole documents are returned, so a source ends within one document of its
    target. A document's copies stand a pass over its source apart.
    """
    keys = [*SOURCE, "text_key", "doc_id"]
    same = Window.partitionBy(*keys)
    begun = (
        pieces.where("start = 0")
        .select(*keys, "slot", "round", "place")
        .withColumn("nth", F.dense_rank().over(same.orderBy("place")))  # tells repeated rows apart
        .checkpoint()  # the sort below reads its input twice
    )
    rows = docs.select(
        whole_row(docs).alias("row"),
        F.col(source).isNull().alias("no_source"),
        F.coalesce(F.col(source), F.lit("")).alias("source"),
        text_key(F.col(text)).alias("text_key"),
        F.col(doc_id).alias("doc_id"),
    ).withColumn("nth", F.row_number().over(same.orderBy(F.lit(0))))
    r, b = rows.alias("r"), begun.alias("b")
    equal = F.col("r.doc_id").eqNullSafe(F.col("b.doc_id"))
    for k in [*keys[:3], "nth"]:
        equal &= F.col(f"r.{k}") == F.col(f"b.{k}")
    order = [F.col(f"b.{k}") for k in ("slot", "no_source", "source", "round", "place")]
    return columns_of(docs, r.join(b, equal).orderBy(*order), "r.row")
