"""Bring chat records of any known layout into one form, and format them for training.

Records come as JSON in whatever layout their source uses. The nested paths of a record, with array
positions left out, are its schema fingerprint. A registry maps fingerprints to declarative mappings
(where the turns are, and which fields hold role and text), so a new layout is a new entry, not new
code. The turns are then written between marks. Marks that occur inside a text are escaped, so a text
can't open or close a turn, and the turns and the loss mask can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from candela.llm.words import text_slices
from candela.session import ship_package

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that models take for control marks. They never stand unescaped inside a text.
CONTROL = (OPEN, CLOSE, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
_CONTROL = re.compile(f"(?=(?:{'|'.join(map(re.escape, CONTROL))}))(.)", re.DOTALL)
_TURN = re.compile(f"{re.escape(OPEN)}([^\n]*)\n(.*?){re.escape(CLOSE)}\n", re.DOTALL)

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


class Layout(NamedTuple):
    """How to read turns: a list of objects with a role and a text, or one field for each turn."""

    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[set[str]]:
        """The sets of paths that records of this layout can have."""
        if self.turns:
            return [{f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"}, {f"{self.turns}[]"}]
        return [{path for _, path in self.fields}]


LAYOUTS = (
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value"),
    Layout(turns="turns", role="speaker", text="text"),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("system", "system"), ("user", "instruction"), ("assistant", "output"))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Nested paths of all leaves, array positions left out. An empty object or array is a leaf."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{at}.{k}" if at else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union({f"{at}[]"} if not value else set(), *(field_paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def registry(layouts: Iterable[Layout]) -> dict[str, Layout]:
    return {fingerprint(paths): layout for layout in layouts for paths in layout.paths()}


def read_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """(role, text) of each turn. What is absent or null is empty; other values stand as their JSON text."""
    if layout.turns:
        turns = [turn if isinstance(turn, dict) else {} for turn in record[layout.turns]]
        found = [(_as_text(turn.get(layout.role)), _as_text(turn.get(layout.text))) for turn in turns]
    else:
        found = [(role, _as_text(record.get(path))) for role, path in layout.fields]
    return [(ROLES.get(role, role), text) for role, text in found]


def _as_text(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, and double backslashes."""
    return _CONTROL.sub(lambda m: m[1] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: m[1], text, flags=re.DOTALL)


def _escape_role(role: str) -> str:
    """As ``escape``, on a single line: a role ends at its line feed."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """(formatted text, its ranges under the loss mask: the texts of the assistant)"""
    parts, mask, size = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{_escape_role(role)}\n", escape(text)
        if role == "assistant":
            mask.append((size + len(head), size + len(head) + len(body)))
        parts += [head, body, f"{CLOSE}\n"]
        size += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), mask


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text, as they were."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def masked_text(formatted: str, mask: Iterable[tuple[int, int]]) -> str:
    """All text under the loss mask, in order, as it was before it was escaped."""
    return "".join(unescape(formatted[start:end]) for start, end in mask)


def format_records(records: DataFrame, layouts: Iterable[Layout] = LAYOUTS) -> DataFrame:
    """Format chat records of mixed layouts.

    ``records`` has ``id`` and ``record`` (a JSON object); other columns are ignored. Returns for each
    row id, fingerprint, formatted and loss (ranges in code points, end exclusive). formatted and loss
    are null if no layout fits the fingerprint, and all three are null for a null record or one that
    isn't a JSON object. Roles and texts that are null or absent from a turn are empty; numbers and
    other values stand as their JSON text. Repeated records are formatted alike.
    """
    ship_package(records.sparkSession)
    known = registry(layouts)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def one(text: str | None) -> tuple[str | None, str | None, list[dict] | None]:
        try:
            record = json.loads(text) if text else None
        except ValueError:
            record = None
        if not isinstance(record, dict):
            return None, None, None
        key = fingerprint(field_paths(record))
        if key not in known:
            return key, None, None
        formatted, mask = format_turns(read_turns(record, known[key]))
        return key, formatted, [{"start": start, "end": end} for start, end in mask]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "record"):
            rows = [one(text) for text in batch.column("record").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([r[0] for r in rows], pa.string()),
                pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.list_(span)),
            ], ["id", "fingerprint", "formatted", "loss"])

    kind = records.schema["id"].dataType.simpleString()
    return records.select("id", "record").mapInArrow(
        run, f"id {kind}, fingerprint string, formatted string, loss array<struct<start: long, end: long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted records, from nothing but their text and loss mask.

    Returns for each row id, n_turns, turns_sha256 (role and text of each turn, each followed by a line
    feed), loss_chars and loss_sha256 (the text under the loss mask) and formatted_chars.
    """
    ship_package(formatted.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "formatted"):
            rows = []
            for text, loss in zip(batch.column("formatted").to_pylist(), batch.column("loss").to_pylist(), strict=True):
                turns = parse_turns(text or "")
                learned = masked_text(text or "", ((s["start"], s["end"]) for s in loss or ()))
                rows.append((len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(learned), _sha256(learned), len(text or "")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())))],
                ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    kind = formatted.schema["id"].dataType.simpleString()
    return formatted.select("id", "formatted", "loss").mapInArrow(
        run, f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
