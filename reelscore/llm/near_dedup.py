"""Near-duplicate groups of SimHash fingerprints by deletion variants.

Two fingerprints that differ in k bits at most are cut into k // 2 + 1
segments. One of these differs by one bit at most, so with the right bit left
out it is equal in both. Each fingerprint is listed under every segment with
every single bit left out, and an equality join finds the candidates. Very many
fingerprints would share such short keys by chance; they are cut finer, and two
or more segments that differ by one bit together make a longer key.
"""

from __future__ import annotations

from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.components import connected_components
from reelscore.llm.fingerprints import with_fingerprints
from reelscore.llm.storage import shuffles_dropped

BITS = 64
# Keys are long enough when a fingerprint shares one with this many others by chance.
CHANCE_PARTNERS = 16


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def key_masks(max_bits: int, n: int = 0) -> list[int]:
    """Sets of bits of which at least one differs by one bit at most, wide enough for ``n`` fingerprints.

    Of max_bits + c - 1 segments, some c together differ by one bit at most: if
    they all had two or more, the other segments would have one each, too many.
    """
    for c in count(1):
        parts = max_bits // 2 + 1 if c == 1 else max_bits + c - 1
        ends = [BITS * i // parts for i in range(parts + 1)]
        segments = [(1 << to) - (1 << at) for at, to in zip(ends, ends[1:])]
        masks = [sum(chosen) for chosen in combinations(segments, c)]
        if n <= CHANCE_PARTNERS << (min(m.bit_count() for m in masks) - 1) or parts == c:
            return masks


def bits_of(mask: int) -> list[int]:
    return [bit for bit in range(BITS) if mask >> bit & 1]


def variant_masks(max_bits: int, n: int = 0) -> list[int]:
    """Each key's mask without each of its bits in turn, as signed numbers."""
    return [signed(mask & ~(1 << bit)) for mask in key_masks(max_bits, n) for bit in bits_of(mask)]


def first_variant(a: Column, b: Column, max_bits: int, n: int = 0) -> Column:
    """The place of the first variant that two fingerprints share, so that a pair is taken once."""
    first, at = F.lit(None).cast("int"), 0
    for mask in key_masks(max_bits, n):
        apart = a.bitwiseXOR(b).bitwiseAND(F.lit(signed(mask)))
        half = F.shiftrightunsigned(apart, 1)
        below = half.bitwiseOR(half - 1).bitwiseAND(F.lit(signed(mask)))  # the mask's bits under the one that differs
        place = F.when(half == 0, F.lit(at)).otherwise(F.lit(at) + F.bit_count(below))
        first = F.coalesce(first, F.when(F.bit_count(apart) <= 1, place))
        at += mask.bit_count()
    return first


def with_variants(prints: DataFrame, masks: list[int]) -> DataFrame:
    """``prints`` once for each of its variants: ``bit`` says which one it is, ``variant`` names its value."""
    keys = [F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)]
    return prints.select("*", F.posexplode(F.array(*keys)).alias("bit", "variant"))


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has distinct values of ``fingerprint`` and ``n``, their rows. In
    each variant the most frequent fingerprint is the centre, and what lies near
    it is linked to it. That joins nearly all of a large group, and settles all
    variants of two fingerprints. In the others, only fingerprints that are still in
    another component than their centre are compared with the rest.
    """
    total = prints.count()
    masks = variant_masks(max_bits, total)
    apart = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y)))
    central = F.struct("n", "fingerprint")

    variants = with_variants(prints.select("fingerprint", "n"), masks)
    centres = variants.groupBy("variant").agg(F.count(F.lit(1)).alias("size"), F.max_by("fingerprint", central).alias("centre"))
    near = variants.join(centres.where("size > 1"), "variant").where(apart("fingerprint", "centre").between(1, max_bits))
    with shuffles_dropped(prints.sparkSession):
        stars = near.select(F.col("fingerprint").alias("a"), F.col("centre").alias("b")).distinct().checkpoint()
    joined = connected_components(stars)

    placed = prints.join(joined, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "n", F.coalesce("component", "fingerprint").alias("own")
    )
    variants = with_variants(placed, masks)
    mixed = (
        variants.groupBy("variant")
        .agg(F.count(F.lit(1)).alias("size"), F.min("own").alias("least"), F.max("own").alias("most"), F.max_by("own", central).alias("main"))
        .where("size > 2 and least != most")
        .select("variant", "main")
    )
    outer = variants.join(mixed, "variant").where("own != main")
    outer = outer.select("variant", "bit", F.col("fingerprint").alias("a"), F.col("own").alias("own_a"))
    others = variants.select(F.col("variant").alias("same"), F.col("fingerprint").alias("b"), F.col("own").alias("own_b"))
    close = (apart("a", "b") <= max_bits) & (F.col("own_a") != F.col("own_b"))
    once = first_variant(F.col("a"), F.col("b"), max_bits, total) == F.col("bit")
    pairs = outer.join(others, (F.col("variant") == F.col("same")) & close & once)
    return joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(pairs.select("a", "b"))


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its fingerprint and the group of documents it belongs to.

    Fingerprints that differ in ``max_bits`` bits at most are linked, and a
    group is all that links reach. Texts without words, null ones included,
    have fingerprint 0 and are linked like others. Columns: doc_id, text_key,
    fingerprint (long), component_id (the group's smallest id; null if all its
    ids are) and kept (true for one row content of each group: its smallest id's).
    """
    rows = with_fingerprints(docs, shingle, doc_id, text).checkpoint()
    prints = rows.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    )
    groups = connected_components(linked_fingerprints(prints, max_bits))
    named = prints.join(groups, prints.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    chosen = named.select("fingerprint", "component").join(firsts, "component")
    return rows.join(chosen, "fingerprint").select(
        "doc_id",
        "text_key",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))).alias("kept"),
    )
