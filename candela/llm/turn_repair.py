"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant in turn, at least once, with
the assistant last; an empty one is sound too. Rows may be kept, given another role or deleted, and
empty turns may be inserted. Which edits are cheapest is searched by branch and bound.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.expressions import WHITE_SPACE
from candela.session import ship_package

#: Cost of each edit, and of leaving a truncated text in.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

ROLES = {"u": "user", "a": "assistant"}

# Where a sound conversation can stand: nothing yet, after the system turn, after a user's, after an
# assistant's. Each state lists the initials that may follow, with the state that they lead to.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SOUND = (0, 3)

BLANK, DUPLICATE, CUT_OFF = 1, 2, 3


def faults(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of each (role, text), 0 if none: blank, seen before, or without a final mark."""
    found, seen = [], set()
    for role, text in turns:
        end = text.rstrip(WHITE_SPACE)[-1:]
        found.append(BLANK if not end else DUPLICATE if (role, text) in seen else CUT_OFF if end not in ".!?" else 0)
        seen.add((role, text))
    return found


def _edits(initial: str, fault: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, state after it, cost) of all that can be done with a row, by the edit's letter."""
    options = [("D", state, DELETE)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT_OFF else 0
        if initial in NEXT[state]:
            options.append(("K", NEXT[state][initial], KEEP + extra))
        options += [("R", after, REROLE + extra) for to, after in NEXT[state].items() if to in ROLES and to != initial]
    return options


def _inserts(state: int) -> list[tuple[str, int, int]]:
    return [("I", after, INSERT) for to, after in NEXT[state].items() if to in ROLES]


def suffix_bounds(initials: list[str], found: list[int]) -> list[list[int]]:
    """For each row and state, a cost that the rows from there on can't be repaired below.

    It is the cost of a simpler task: nothing has to be inserted before a kept or changed row beyond
    one turn, and the end may lie in any state.
    """
    bounds = [[0] * len(NEXT)]
    for initial, fault in zip(reversed(initials), reversed(found)):
        after = bounds[-1]
        own = [min(cost + after[to] for _, to, cost in _edits(initial, fault, state)) for state in range(len(NEXT))]
        bounds.append([min([own[state], *(cost + own[to] for _, to, cost in _inserts(state))])
                       for state in range(len(NEXT))])
    return bounds[::-1]


def cheapest_edits(initials: list[str], found: list[int]) -> tuple[int, str]:
    """(cost, edits) that make a conversation sound; of equal cost the edits that sort first.

    Depth-first branch and bound on an explicit stack. A node is a row and a state. A branch ends
    where its cost and the bound of the rest exceed the incumbent's cost, or where the node was
    reached as cheaply before: edits are tried in the order of their letters, so the earlier way sorts
    first. The search starts from the incumbent of deleting everything, and a first dive along the
    bounds replaces that.
    """
    n, bounds = len(initials), suffix_bounds(initials, found)

    def children(row: int, state: int) -> list[tuple[str, int, int, int]]:
        moves = [(edit, row + 1, to, cost) for edit, to, cost in (_edits(initials[row], found[row], state) if row < n else [])]
        return sorted(moves + [(edit, row, to, cost) for edit, to, cost in _inserts(state)])

    best, edits = min((DELETE * n, "D" * n), _dive(n, bounds, children))
    reached: dict[tuple[int, int], int] = {}
    stack, path = [(0, 0, 0, 0, "")], []
    while stack:
        row, state, cost, depth, edit = stack.pop()
        del path[max(depth - 1, 0):]
        if edit:
            path.append(edit)
        if cost + bounds[row][state] > best or reached.get((row, state), cost + 1) <= cost:
            continue
        reached[row, state] = cost
        if row == n and state in SOUND:
            best, edits = min((best, edits), (cost, "".join(path)))
        for edit, to_row, to, price in reversed(children(row, state)):
            stack.append((to_row, to, cost + price, depth + 1, edit))
    return best, edits


def _dive(n, bounds, children) -> tuple[int, str]:
    """A good way through, always taking the child with the least cost and bound."""
    row, state, total, path = 0, 0, 0, []
    while row < n or state not in SOUND:
        edit, row, state, cost = min(children(row, state), key=lambda c: (c[3] + bounds[c[1]][c[2]], -c[1], c[0]))
        path.append(edit)
        total += cost
    return total, "".join(path)


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The sound conversation that ``edits`` make of ``turns``."""
    rows, state, repaired = iter(turns), 0, []
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = next(ROLES[to] for to in NEXT[state] if to in ROLES)
        repaired.append((role, text))
        state = NEXT[state][role[0]]
    return repaired


def _report(turns: list[dict]) -> dict:
    pairs = [(t["role"], t["text"]) for t in turns]
    known = {t["turn"] for t in turns if t["turn"] is not None}
    found, initials = faults(pairs), [role[:1] or " " for role, _ in pairs]
    cost, edits = cheapest_edits(initials, found)
    repaired = apply_edits(pairs, edits)
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": found.count(BLANK), "duplicate": found.count(DUPLICATE), "truncated": found.count(CUT_OFF),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": edits, "repaired": [{"role": r, "text": t} for r, t in repaired],
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()}


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_REPORT = pa.schema([(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                    + [("audit", pa.string()), ("repaired", _TURNS), ("repaired_sha256", pa.string())])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, and what makes it sound at the least cost.

    ``turns`` has conv_id, turn, role and text, one row a turn; other columns are ignored. Turns are
    taken in the order of ``turn``, nulls first, and then by role and text. A null role or text counts
    as a blank. Returns for each conv_id, a null one included:

    - ``gaps``: missing turn numbers; ``blank``, ``duplicate`` and ``truncated``: rows by their first
      fault; ``illegal``: neighbours whose roles can't follow each other;
    - ``cost`` and ``audit``: the cheapest edits, a letter each: Keep, Rerole, Delete or Insert. Blank
      and repeated rows are always deleted;
    - ``repaired``: the sound conversation, and ``repaired_sha256`` of its ``role:text`` lines.

    An empty table gives no rows. A conversation is held by one task, with its edits but without
    copies of its texts.
    """
    ship_package(turns.sparkSession)
    space = F.lit(" ")
    row = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                   F.coalesce("text", space).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                reports = pa.RecordBatch.from_pylist([_report(t.as_py()) for t in part.column("turns")], _REPORT)
                yield pa.RecordBatch.from_arrays([part.column("conv_id"), *reports.columns], ["conv_id", *_REPORT.names])

    kind = turns.schema["conv_id"].dataType.simpleString()
    numbers = ", ".join(f"{f.name} long" for f in _REPORT if f.type == pa.int64())
    return grouped.mapInArrow(run, f"conv_id {kind}, {numbers}, audit string, "
                                   "repaired array<struct<role: string, text: string>>, repaired_sha256 string")
