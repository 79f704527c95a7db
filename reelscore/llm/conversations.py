"""Repair of conversations with lost, repeated, cut or misattributed turns.

Only small facts about each turn are sorted into the order of its conversation
and run through the search for the cheapest edits. The texts stay spread over
all tasks and meet their edits by content, so a conversation that holds a third
of all rows sends a few dozen bytes for each turn through one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelscore.llm.turns import ASSISTANT, BLANK, DELETE, DUPLICATE, INSERT, REROLE, ROLES, SOUND, TRUNCATED, USER, Repair

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
AT_ONCE = 8192
LONG = (1 << 63) - 1


class _Conversation:
    """Counts over one conversation's turns in order, beside the search for its repair."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.repair = Repair(width=32)
        self.faults = [0, 0, 0, 0]
        self.illegal = self.turns = 0
        self.first = self.last_turn = self.last_initial = None

    def add(self, turn: int | None, initial: str, fault: int, content: bytes) -> None:
        self.repair.add(initial, fault, content)
        self.faults[fault] += 1
        self.illegal += self.last_initial is not None and self.last_initial + initial not in LEGAL
        self.last_initial = initial
        if turn is not None and turn != self.last_turn:
            self.first = turn if self.first is None else self.first
            self.last_turn = turn
            self.turns += 1

    def rows(self) -> Iterator[tuple]:
        """A row for each turn of the repaired conversation, last one first, and then the report."""
        audit = bytearray()
        for turn, edits, state, content in self.repair.edits():
            audit += edits[::-1].encode()
            for back, edit in enumerate(reversed(edits)):  # three places for each turn: two insertions and itself
                if edit != DELETE:
                    role = ROLES.get(state) if edit in (INSERT, REROLE) else None
                    yield self.conv_id, 3 * turn + 2 - back, role, None if edit == INSERT else content, *[None] * 7
                    state = ASSISTANT if state == USER else USER
        gaps = self.last_turn - self.first + 1 - self.turns if self.turns else 0
        counts = [min(gaps, LONG), self.faults[BLANK], self.faults[DUPLICATE], self.faults[TRUNCATED], self.illegal, self.repair.cost]
        yield self.conv_id, None, None, None, *counts, audit[::-1].decode()


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with one row per conversation.

    Turns are taken by ``turn``, nulls first, then by role and text; a null role or
    text counts as one space. Each has one fault at most: ``blank`` (no text but
    ASCII white space), ``duplicate`` (the conversation had this role and text
    before) or ``truncated`` (the last character isn't one of ``.!?``). The repaired
    conversation is empty, or an optional system turn and then user and assistant
    in turn, by roles' first letters. Edits are K (keep, free), R (make the turn the
    user's or the assistant's, 3), D (delete, 4; a must for blank and duplicate
    turns) and I (insert an empty turn, 3); a truncated turn that stays costs 3. The
    cheapest edits are taken, of equally cheap ones the first in the alphabet.

    Repaired turns: conv_id, place (long, rises along a conversation, with gaps),
    role, text. Report: conv_id, gaps (turn numbers missing between the first and
    the last), blank, duplicate, truncated, illegal (neighbours other than system
    and user, user and assistant, assistant and user), cost (all long) and audit
    (the edits' letters). Other columns of ``turns`` are not read. Empty tables
    give empty results.
    """
    said = turns.select(
        F.col(conv_id).alias("conv_id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    ).withColumn("content", F.unhex(F.sha2(F.concat(F.char_length("role"), F.lit(":"), "role", "text"), 256)))
    body = F.rtrim("text", F.lit(WHITE_SPACE))
    earlier = Window.partitionBy("conv_id", "content").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(F.col("body_end") == "", BLANK)
        .when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.col("body_end").isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    facts = (
        said.select("conv_id", "turn", "role", F.left("text", F.lit(32)).alias("start"), "content", F.right(body, F.lit(1)).alias("body_end"))
        .select("conv_id", "turn", "role", "start", "content", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "start", "content")
        .select("conv_id", "turn", "initial", "fault", "content")
    )
    columns = f"place long, role string, content binary, {', '.join(f'{c} long' for c in COUNTS)}, audit string"
    schema = StructType([said.schema["conv_id"], *StructType.fromDDL(columns).fields])

    def in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current = None
        for batch in batches:
            for own, *fact in zip(*[c.to_pylist() for c in batch.columns]):
                if current is None or own != current.conv_id:
                    if current:
                        yield from current.rows()
                    current = _Conversation(own)
                current.add(*fact)
        if current:
            yield from current.rows()

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            types = [first.schema.field(0).type, pa.int64(), pa.string(), pa.binary(), *[pa.int64()] * len(COUNTS), pa.string()]
            rows = in_order(chain([first], batches))
            while held := list(islice(rows, AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=schema.names)

    edits = facts.mapInArrow(repaired, schema).checkpoint()
    report = edits.where("audit is not null").select("conv_id", *COUNTS, "audit")
    kept = edits.where("content is not null").select(F.col("conv_id").alias("own"), "place", F.col("role").alias("new_role"), "content")
    texts = said.groupBy("conv_id", "content").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    stay = kept.join(texts, (kept.content == texts.content) & kept.own.eqNullSafe(texts.conv_id)).select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text"
    )
    new = edits.where("content is null and audit is null").select("conv_id", "place", "role", F.lit("").alias("text"))
    return stay.unionByName(new), report


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines in the order of ``place``.

    A conversation is hashed as it streams by, so none is ever held in memory.
    """
    ordered = turns.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("sha256 string").fields])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for own, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                line = line.as_py().encode("utf-8", "surrogatepass")
                if current is not None and own == current[0]:
                    current[1].update(b"\n" + line)
                    continue
                if current is not None:
                    done.append(current)
                current = own, hashlib.sha256(line)
            yield _hash_rows(done, batch.schema.field(0).type, schema)
            last = batch.schema.field(0).type
        if current is not None:
            yield _hash_rows([current], last, schema)

    return ordered.mapInArrow(hashed, schema)


def _hash_rows(done: list[tuple], own: pa.DataType, schema: StructType) -> pa.RecordBatch:
    columns = [pa.array([i for i, _ in done], own), pa.array([h.hexdigest() for _, h in done], pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=schema.names)
