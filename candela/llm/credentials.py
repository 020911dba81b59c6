"""Find secrets in texts, and link weak candidates to the parts that make them a credential.

Three kinds of span speak for themselves: assignments to a secret's name, cloud access keys and
long hexadecimal strings. Other strings are only suspicious when their counterparts are near: a
long mixed token is a ``key`` if an access identifier stands in the same scope, and an ``endpoint``
is worth rotating with a credential if both an identifier and a secret stand there. A scope is a
paragraph (text between blank lines), and parts link over at most ``REACH`` code points.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from candela.llm.words import text_slices
from candela.session import ship_package

REACH = 400

#: Kinds of span in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "ident", "key", "endpoint")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENT = re.compile(
    r"""(?:client_?id|access_?key_?id|account_?id|user_?name)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{4,})""",
    re.IGNORECASE | re.ASCII)
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}(?![A-Za-z0-9+/_-])")
_ENDPOINT = re.compile(r"""(?:https?|jdbc:[a-z]+|postgres|mysql|amqp)://[^\s"'<>]+""")
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")

Span = tuple[int, str, int]


def sure_spans(text: str) -> list[Span]:
    """(start, kind, end) of the spans that need no other part."""
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


def linked_spans(text: str, sure: list[Span]) -> list[Span]:
    """Weak candidates with complementary parts in their scope and reach."""
    idents = [(m.start(1), "ident", m.end(1)) for m in _IDENT.finditer(text)]
    anchors = sorted(idents + [s for s in sure if s[1] == "access"])
    if not anchors:
        return []
    taken = _Spans(sure, [])
    keys = [(m.start(), "key", m.end()) for m in _KEY.finditer(text)
            if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and not taken.overlap(*m.span())]
    secrets = sorted(keys + [s for s in sure if s[1] != "access"])
    ends = [m.start() for m in _BLANK_LINE.finditer(text)]
    near_anchor, near_secret = _Spans(anchors, ends).near, _Spans(secrets, ends).near
    found = [s for s in keys if near_anchor(s)] + [s for s in idents if near_secret(s)]
    if "://" in text:
        places = [(m.start(), "endpoint", m.end()) for m in _ENDPOINT.finditer(text)]
        found += [s for s in places if near_anchor(s) and near_secret(s)]
    return found


class _Spans:
    """Spans to join others with, by their starts and by how far each scope's spans reach up to there."""

    def __init__(self, spans: list[Span], scope_ends: list[int]):
        spans = sorted(spans)
        self.scope_ends = scope_ends
        self.starts = [start for start, _, _ in spans]
        self.scopes = [bisect_left(scope_ends, start) for start in self.starts]
        self.reach: list[int] = []
        for i, (_, _, end) in enumerate(spans):
            same = i > 0 and self.scopes[i] == self.scopes[i - 1]
            self.reach.append(max(end, self.reach[-1]) if same else end)

    def overlap(self, start: int, end: int) -> bool:
        """Whether any span shares a character with this range. There is one scope only."""
        at = bisect_left(self.starts, end)
        return at > 0 and self.reach[at - 1] > start

    def near(self, span: Span) -> bool:
        """Whether any span of the same scope is within ``REACH``."""
        start, _, end = span
        scope, at = bisect_left(self.scope_ends, start), bisect_right(self.starts, start)
        return (at > 0 and self.scopes[at - 1] == scope and self.reach[at - 1] >= start - REACH) or (
            at < len(self.starts) and self.scopes[at] == scope and self.starts[at] <= end + REACH)


def find_credentials(docs: DataFrame) -> DataFrame:
    """Secrets in each document's whole text.

    ``docs`` has doc_id and text; other columns are ignored. Returns for each row doc_id and spans,
    an array of (kind, start, end) in code points, end exclusive, ordered by start and then kind as
    in ``KINDS``. Spans of one kind don't overlap. A null or empty text has no spans. Repeated rows
    are judged alike.
    """
    ship_package(docs.sparkSession)
    order = {kind: i for i, kind in enumerate(KINDS)}
    span_type = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                sure = sure_spans(text or "")
                spans = sorted(sure + linked_spans(text or "", sure), key=lambda s: (s[0], order[s[1]]))
                rows.append([{"kind": kind, "start": start, "end": end} for start, kind, end in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(rows, pa.list_(span_type))], ["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>")
