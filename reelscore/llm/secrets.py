"""Secret scans that link the parts of a credential.

Some strings are secrets by themselves: a long value assigned to a password, a
cloud access id, a long hexadecimal run. Others are weak: a user name, a short
or unnamed key, a service address. These are reported only where parts that
complete each other stand close together.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.documents import result_schema

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "identifier", "key", "endpoint"]

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# The weak parts; group 1 is what is reported. A name may end a longer one, as in
# DB_USER, aws_secret_access_key or dbPassword.
NAME = r"(?-i:(?<![A-Za-z0-9])|(?<=[a-z0-9])(?=[A-Z]))"
IDENTIFIER = re.compile(
    NAME + r"""(?:user(?:_?name)?|login|account(?:_?id)?|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([\w.@+-]{3,})""",
    re.ASCII | re.IGNORECASE,
)
KEY = re.compile(
    NAME + r"""(?:(?:pass|pwd|passwd|password|secret|token|credentials?|(?:api_?|private_?|secret_?|access_?)?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=!@#$%^&*-]{6,})""",
    re.ASCII | re.IGNORECASE,
)
ENDPOINT = re.compile(r"""\b([a-z][a-z0-9+.-]{1,20}://[^\s"'<>]{4,}|(?:[a-z0-9-]{1,63}\.){2,8}[a-z]{2,12}:[0-9]{2,5})""", re.ASCII)
# A key without a name: a long string of many different characters.
UNNAMED = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}(?![A-Za-z0-9+/_-])")
LEAST_VARIETY = 16
HINT = re.compile(r"[:=]|AKIA")

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """Strings that are reported wherever they stand."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return spans + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def unnamed_keys(text: str) -> list[Span]:
    """Long strings with capital and small letters, digits and at least ``LEAST_VARIETY`` different characters."""
    return [
        (m.start(), m.end(), "key")
        for m in UNNAMED.finditer(text)
        if len(set(m[0])) >= LEAST_VARIETY and all(re.search(kind, m[0]) for kind in ("[A-Z]", "[a-z]", "[0-9]"))
    ]


def linked_spans(text: str, strong: list[Span], reach: int) -> list[Span]:
    """Weak candidates that have a part which completes them within ``reach`` characters.

    An identifier needs a key, a key an identifier or an endpoint, and an
    endpoint a key. Strong spans count as keys, access ids as identifiers. A key
    without a name needs an access id and completes nothing else.
    Each kind's spans are sorted, so the nearest one on either side decides and
    no pairs are formed.
    """
    weak = [(m.start(1), m.end(1), kind) for kind, what in (("identifier", IDENTIFIER), ("key", KEY), ("endpoint", ENDPOINT)) for m in what.finditer(text)]
    access = sorted(s[:2] for s in strong if s[2] == "access")
    unnamed = unnamed_keys(text) if access else []
    if not weak and not unnamed:
        return []
    strong = sorted(strong)
    parts: dict[str, list[tuple[int, int]]] = {"identifier": [], "key": [], "endpoint": []}
    for start, end, kind in sorted([*weak, *strong]):
        parts[{"access": "identifier", "assign": "key", "hex": "key"}.get(kind, kind)].append((start, end))
    parts["access"] = access
    furthest = {kind: running_ends(spans) for kind, spans in parts.items()}

    def near(kind: str, start: int, end: int) -> bool:
        at = bisect.bisect_right(parts[kind], (end + reach, -1))
        return at > 0 and furthest[kind][at - 1] >= start - reach

    def outside(spans: list[Span]) -> Callable[[Span], bool]:
        spans = sorted(spans)
        ends = running_ends([s[:2] for s in spans])

        def apart(span: Span) -> bool:
            at = bisect.bisect_left(spans, (span[1],))
            return at == 0 or ends[at - 1] <= span[0]

        return apart

    needs = {"identifier": ["key"], "key": ["identifier", "endpoint"], "endpoint": ["key"]}
    linked = [s for s in filter(outside(strong), weak) if any(near(kind, *s[:2]) for kind in needs[s[2]])]
    return linked + [s for s in filter(outside([*strong, *weak]), unnamed) if near("access", *s[:2])]


def running_ends(spans: list[tuple[int, int]]) -> list[int]:
    """The furthest end among each span and those before it."""
    ends, most = [], -1
    for _, end in spans:
        most = max(most, end)
        ends.append(most)
    return ends


def find_secrets(docs: DataFrame, reach: int = 300, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with the array ``spans`` of (kind, start, end).

    Positions count code points, ends are exclusive, and spans are sorted by
    start, then kind. A scope never crosses a document, so the parts are joined
    where the text is read and nothing is shuffled. Null and empty texts have no
    spans; repeated rows are scanned each; other columns are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    schema = result_schema(rows, "spans array<struct<kind: string, start: long, end: long>>")

    def spans_of(text: str) -> list[dict]:
        strong = strong_spans(text)
        every = strong + (linked_spans(text, strong, reach) if HINT.search(text) else [])
        every.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        return [{"kind": kind, "start": start, "end": end} for start, end, kind in every]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([spans_of(t.as_py()) for t in batch.column(1)], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=schema.names)

    return rows.mapInArrow(scan, schema)
