"""SimHash fingerprints of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.documents import result_schema, text_key

SEED = 42
AT_ONCE = 1 << 14


def simhash(text: str, shingle: int) -> int:
    """64-bit fingerprint: a bit is 1 if set in over half of the shingles' hashes.

    Shingles are ``shingle`` words joined by blanks, A-Z in lower case, repeats
    included. A shorter text is one shingle; a text without words gives 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    votes = np.zeros(64, "int64")
    for at in range(0, len(last), AT_ONCE):
        hashes = np.array(
            [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(first[at : at + AT_ONCE], last[at : at + AT_ONCE])], "<u8"
        )
        votes += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * votes > len(last), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row; a null text counts as empty."""
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    schema = result_schema(rows, "text_key long, fingerprint long")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(t.as_py(), shingle) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found], names=schema.names)

    return rows.mapInArrow(hashed, schema)
