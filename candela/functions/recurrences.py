"""Plans of chained exponential smoothings, evaluated on one block of rows.

A plan lists smoothings (``Ewm``) and null-safe arithmetic on their results
(``Derived``). Columns that come from Spark are level 0; a smoothing is one
level above its source, and a derived column is at the level of its highest
argument. Level ``k`` smoothings can be summarized for the block scan once all
lower levels are known, so a plan of ``L`` levels needs ``L`` summary passes
and one final pass in whole-series mode, or a single pass when every group is
an independent series segment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from candela.functions.smoothing import UNDEFINED, State, Summary, forward, summarize


@dataclass(frozen=True)
class Ewm:
    """``name = ewm(source, alpha)``."""

    name: str
    alpha: float
    source: str


@dataclass(frozen=True)
class Derived:
    """Null-safe arithmetic on earlier columns.

    ``diff``: a - b. ``pct``: 100 * a / b, null where b is 0. ``dx``:
    100 * |a - b| / (a + b), null where a + b is 0.
    """

    name: str
    op: str
    args: tuple[str, ...]


@dataclass(frozen=True)
class KernelPlan:
    ewms: tuple[Ewm, ...] = ()
    derived: tuple[Derived, ...] = ()

    def levels(self) -> dict[str, int]:
        level: dict[str, int] = {}
        pending = list(self.ewms) + list(self.derived)
        while pending:
            progressed = False
            for item in list(pending):
                refs = (item.source,) if isinstance(item, Ewm) else item.args
                if any(r in (i.name for i in pending) for r in refs):
                    continue
                base = max((level.get(r, 0) for r in refs), default=0)
                level[item.name] = base + 1 if isinstance(item, Ewm) else base
                pending.remove(item)
                progressed = True
            if not progressed:
                raise ValueError("recurrence plan has a cycle")
        return level

    def depth(self) -> int:
        levels = self.levels()
        return max((levels[e.name] for e in self.ewms), default=0)

    def inputs(self) -> list[str]:
        produced = {e.name for e in self.ewms} | {d.name for d in self.derived}
        refs = [e.source for e in self.ewms] + [a for d in self.derived for a in d.args]
        return sorted({r for r in refs if r not in produced})

    def alphas(self) -> dict[str, float]:
        return {e.name: e.alpha for e in self.ewms}


def _derive(op: str, args: list[np.ndarray]) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        if op == "diff":
            return args[0] - args[1]
        if op == "pct":
            out = 100.0 * args[0] / args[1]
            out[args[1] == 0] = np.nan
            return out
        if op == "dx":
            denom = args[0] + args[1]
            out = 100.0 * np.abs(args[0] - args[1]) / denom
            out[denom == 0] = np.nan
            return out
    raise ValueError(f"unknown derived op {op!r}")


def evaluate(
    columns: dict[str, np.ndarray], plan: KernelPlan, states: dict[str, State], upto: int
) -> dict[str, np.ndarray]:
    """Compute every smoothing and derived column of level <= ``upto``.

    ``columns`` holds the level-0 inputs as float arrays (NaN for null) in row
    order; ``states`` the incoming state per smoothing (undefined if absent).
    """
    levels = plan.levels()
    out = dict(columns)
    top = max(levels.values(), default=0)
    for level in range(0, min(upto, top) + 1):
        for e in plan.ewms:
            if levels[e.name] == level:
                out[e.name] = forward(out[e.source], e.alpha, states.get(e.name, UNDEFINED))[0]
        for d in plan.derived:
            if levels[d.name] == level:
                out[d.name] = _derive(d.op, [out[a] for a in d.args])
    return out


def block_summaries(
    columns: dict[str, np.ndarray], plan: KernelPlan, states: dict[str, State], level: int
) -> list[tuple[str, Summary]]:
    """Summaries of the level-``level`` smoothings of one block."""
    levels = plan.levels()
    known = evaluate(columns, plan, states, level - 1)
    return [
        (e.name, summarize(known[e.source], e.alpha)) for e in plan.ewms if levels[e.name] == level
    ]


def float_columns(pdf: pd.DataFrame, names: list[str]) -> dict[str, np.ndarray]:
    """Level-0 inputs of a block as float arrays, NaN for null."""
    return {n: pd.to_numeric(pdf[n], errors="coerce").to_numpy(dtype="float64", na_value=np.nan)
            for n in names}
