"""Secrets in texts, and credentials put together from their parts.

Three patterns are sure signs of a secret. Other parts, such as a user name, a
short password or a server's address, mean little alone. They are reported only
where an identifier and a secret stand close together in one block of text.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

#: Kinds of spans, in the order in which spans with one start are listed.
SURE = ("assign", "access", "hex")
KINDS = SURE + ("identifier", "secret", "endpoint")

_SET = r"""["']?\x20*[:=]\x20*["']?"""
_NAMED = rf"(?:password|passwd|secret|token|api_?key){_SET}([A-Za-z0-9+/_.=-]+)"
_IDENTIFIER = rf"(?:access_?key_?id|client_?id|account|user_?(?:name|id)?|login){_SET}[A-Za-z0-9_.@+-]{{3,}}"

ASSIGN = re.compile(_NAMED, re.IGNORECASE | re.ASCII)
LEAST_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(rf"(?<![A-Za-z0-9]){_IDENTIFIER}", re.IGNORECASE | re.ASCII)
#: Weak secrets: values of vaguer names, and opaque words of 20 to 100 characters.
SECRET = re.compile(
    rf"(?<![A-Za-z0-9])(?:(?:pass(?:word|wd|phrase)?|pwd|pin|key|auth|credentials?|signature){_SET}[^\s\"',;]{{4,}}"
    r"|(?=[a-z0-9+/]{0,99}[A-Z])(?=[A-Za-z+/]{0,99}[0-9])[A-Za-z0-9+/]{20,100}={0,2}(?![A-Za-z0-9+/=]))",
    re.ASCII,
)
ENDPOINT = re.compile(r"[a-z][a-z0-9+]{1,20}://[^\s\"'<>]+|(?:host|server|endpoint)" + _SET + r"[A-Za-z0-9.-]+(?::[0-9]+)?")
BLOCK_END = re.compile(r"\n[ \t\r]*\n")
#: Code points between the starts of parts that belong together.
REACH = 300
#: Texts without any of these hold nothing to report.
SIGNS = rf"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{{16}}|[0-9a-f]{{24}}|(?i:{_IDENTIFIER})"

Span = tuple[int, int, int]  # start, place in KINDS, end


def sure_spans(text: str) -> list[Span]:
    """What the three sure patterns find; each is searched from left to right without overlaps."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    for kind, pattern in enumerate((ACCESS, HEX), start=1):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
    return sorted(found)


def _apart(pattern: re.Pattern, text: str, kind: int, taken: list[Span]) -> list[Span]:
    """Matches that overlap none of ``taken``, whose spans don't overlap each other."""
    starts = [s[0] for s in taken]
    out = []
    for m in pattern.finditer(text):
        i = bisect_right(starts, m.start())
        if (i == 0 or taken[i - 1][2] <= m.start()) and (i == len(taken) or taken[i][0] >= m.end()):
            out.append((m.start(), kind, m.end()))
    return out


def _united(spans: list[Span]) -> list[Span]:
    """Sorted spans, with those that overlap made one."""
    out: list[Span] = []
    for start, kind, end in sorted(spans):
        if out and start < out[-1][2]:
            out[-1] = (out[-1][0], out[-1][1], max(end, out[-1][2]))
        else:
            out.append((start, kind, end))
    return out


def _nearest(at: Span, parts: list[Span], ends: list[int]) -> Span | None:
    """The part that starts nearest to ``at``, if it lies within reach and in the same block."""
    i = bisect_right(parts, at)
    block = bisect_right(ends, at[0])
    near = [p for p in parts[max(i - 1, 0) : i + 1] if abs(p[0] - at[0]) <= REACH and bisect_right(ends, p[0]) == block]
    return min(near, key=lambda p: (abs(p[0] - at[0]), p), default=None)


def linked_credentials(text: str, sure: list[Span]) -> list[tuple[Span, Span, Span | None]]:
    """Each secret with the nearest identifier and endpoint of its block; those without an identifier are left out."""
    taken = _united(sure)
    identifiers = sorted([s for s in sure if s[1] == 1] + _apart(IDENTIFIER, text, 3, taken))
    if not identifiers:
        return []
    taken = _united(taken + identifiers)
    secrets = sorted([s for s in sure if s[1] != 1] + _apart(SECRET, text, 4, taken))
    endpoints = _apart(ENDPOINT, text, 5, _united(taken + secrets))
    ends = [m.start() for m in BLOCK_END.finditer(text)]
    found = ((s, _nearest(s, identifiers, ends), _nearest(s, endpoints, ends)) for s in secrets)
    return [x for x in found if x[1]]


SCHEMA = """doc_id bigint, spans array<struct<kind:string,start:int,end:int>>,
    credentials array<struct<identifier:int,secret:int,endpoint:int>>"""


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        spans: list[list[dict]] = [[]] * len(texts)
        credentials: list[list[dict]] = [[]] * len(texts)
        for row in pc.indices_nonzero(pc.match_substring_regex(texts, SIGNS)).to_pylist():
            text = texts[row].as_py()
            sure = sure_spans(text)
            linked = linked_credentials(text, sure)
            every = sorted({*sure, *(part for parts in linked for part in parts if part)})
            spans[row] = [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in every]
            credentials[row] = [{"identifier": i[0], "secret": s[0], "endpoint": e and e[0]} for s, i, e in linked]
        part = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        whole = pa.struct([("identifier", pa.int32()), ("secret", pa.int32()), ("endpoint", pa.int32())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(spans, pa.list_(part)), pa.array(credentials, pa.list_(whole))],
            names=["doc_id", "spans", "credentials"],
        )


def find_credentials(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``spans`` of secrets in each text, and the ``credentials`` they make.

    A span has a kind, a start and an exclusive end in code points. A credential
    names the starts of its parts; its endpoint may be null. Each row is searched
    on its own, so repeated and null ids change nothing. A null text counts as
    empty and has no spans, as has any text without secrets. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(_scan, SCHEMA)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credential_counts(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets each sure pattern finds, a digest of their places, and all spans."""

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    sure = F.filter("spans", lambda s: s["kind"].isin(*SURE))
    return find_credentials(docs).select(
        "doc_id", *[number(kind) for kind in SURE], F.sha2(written(sure), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"), "credentials"
    )
