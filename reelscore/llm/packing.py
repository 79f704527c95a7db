"""Best-fit packing of tokenised documents into sequences of fixed length.

Each task packs the documents it reads as they come. It keeps a fixed number
of open sequences, known by their free space: bit f of one integer is set when
some open sequence has f tokens free, so the tightest fit is the lowest set bit
at or above a piece's length. When a new sequence would be one too many, the
fullest closes. Nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.documents import result_schema
from reelscore.llm.subwords import shared_subword_ids

DOCS_AT_ONCE = 500


class OpenSequences:
    """At most ``limit`` open sequences of ``length`` tokens."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.free = 0  # bit f: an open sequence has f tokens free
        self.open: dict[int, list[int]] = {}
        self.n_open = self.n_begun = 0

    def _take(self, free: int) -> int:
        sequences = self.open[free]
        chosen = sequences.pop()
        if not sequences:
            self.free ^= 1 << free
        self.n_open -= 1
        return chosen

    def place(self, n: int) -> tuple[int, int]:
        """The sequence and the offset of a piece of ``n`` tokens."""
        fits = self.free >> n << n
        if fits:
            free = (fits & -fits).bit_length() - 1
            chosen = self._take(free)
        else:
            free, chosen = self.length, self.n_begun
            self.n_begun += 1
        left = free - n
        if left:
            if self.n_open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            self.open.setdefault(left, []).append(chosen)
            self.free |= 1 << left
            self.n_open += 1
        return chosen, self.length - free


def piece_bounds(n: int, length: int) -> list[tuple[int, int]]:
    """Cut ``n`` tokens into full pieces; a shorter rest comes first."""
    rest = n % length
    starts = [*([0] if rest else []), *range(rest, n, length)]
    return list(zip(starts, [*starts[1:], n]))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 1024,
    end_id: int = 2,
    open_sequences: int = 512,
    with_ids: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a byte-level tokenizer's ranks that every
    executor has. A document is its text's ids and then ``end_id``; a null text
    counts as empty, so each row fills at least one token. Longer documents are
    cut into full pieces after a first, shorter one; others stay whole.

    Returns a row per piece: doc_id, piece (from 0), start (tokens of the
    document before it), length, ids_crc32, sequence_id, offset and, if
    ``with_ids``, token_ids. Repeated rows are packed each. Other columns are
    not read. An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    columns = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    schema = result_schema(rows, columns + ", token_ids array<int>" * with_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, sequences = shared_subword_ids(tokenizer), OpenSequences(length, open_sequences)
        first_sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(at, DOCS_AT_ONCE)
                out, tokens = [], []
                for row, text in enumerate(some.column(1)):
                    ids = np.append(ids_of(text.as_py()), np.uint32(end_id)).astype("<u4", copy=False)
                    for piece, (start, end) in enumerate(piece_bounds(len(ids), length)):
                        sequence, offset = sequences.place(end - start)
                        own = ids[start:end]
                        out.append((row, piece, start, end - start, zlib.crc32(own.tobytes()), first_sequence + sequence, offset))
                        tokens.append(own)
                table = np.array(out, "int64").T
                columns = [some.column(0).take(pa.array(table[0])), pa.array(table[1].astype("int32")), *map(pa.array, table[2:])]
                if with_ids:
                    ends = np.cumsum([0, *map(len, tokens)]).astype("int32")
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens).astype("int32"))))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(pack, schema)
