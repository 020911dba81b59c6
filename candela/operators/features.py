"""Indicator features and the pipeline that applies them to many series.

A feature appends columns to a candle DataFrame. Every feature is causal and
counts rows, not time, within a series ordered by ``open_time``; series never
affect each other and gaps in time are ignored.

Built-in features declare three kinds of work:

* window columns (SMA, momentum, previous bar, true range, directional
  movement), computed by Spark's window operator over row blocks that carry
  ``halo`` rows of history;
* exponential smoothings, which no window frame can express, run in pandas
  over the same blocks with the block scan of ``candela.functions.smoothing``;
* null-safe arithmetic between smoothings (MACD line, DI, DX).

All built-in features of a pipeline are fused into one plan, so a whole
default feature set costs one shuffle into blocks plus one pandas pass per
smoothing level and a final one. A user feature (``SeriesFeature``) receives
each block in order with its declared lookback and runs as its own pandas
step, which keeps the pipeline's order: later features see earlier outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.recurrences import Derived, Ewm, KernelPlan, block_summaries, evaluate, float_columns
from candela.functions.smoothing import UNDEFINED, Summary, advance
from candela.operators.series import Layout, number_rows

NativeFn = Callable[[WindowSpec], Column]


def _check_window(value, what: str = "window") -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{what} must be a positive int, got {value!r}")
    return value


def _require(columns: Sequence[str], needed: Sequence[str]) -> None:
    missing = [c for c in needed if c not in columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")


@dataclass
class Parts:
    """The work one feature contributes to a fused plan."""

    natives: list[tuple[str, NativeFn]] = field(default_factory=list)
    ewms: list[Ewm] = field(default_factory=list)
    derived: list[Derived] = field(default_factory=list)
    outputs: list[tuple[str, str]] = field(default_factory=list)  # (internal, public)
    halo: int = 0


class Feature:
    """A feature: appends columns to a series of candles."""

    def needed_columns(self) -> list[str]:
        return []

    def output_names(self) -> list[str]:
        raise NotImplementedError

    def parts(self, tag: str) -> Parts:
        raise NotImplementedError


class MA(Feature):
    """Moving average of ``cal_col``: ``SMA_{n}`` (simple) or ``EMA_{n}`` (exponential).

    SMA is null unless all ``n`` rows exist and are non-null. EMA is
    ``ewm(x, 2 / (n + 1))`` from the first row, with no warm-up nulls.
    """

    def __init__(self, window: int = 20, type: str = "simple", cal_col: str = "close",
                 alias: str | None = None):
        self.window = _check_window(window)
        if type not in ("simple", "exponential"):
            raise ValueError(f"unknown moving average {type!r}: use simple or exponential")
        self.type = type
        self.cal_col = cal_col
        self.name = alias or f"{'SMA' if type == 'simple' else 'EMA'}_{window}"

    def needed_columns(self):
        return [self.cal_col]

    def output_names(self):
        return [self.name]

    def parts(self, tag):
        n, x = self.window, self.cal_col
        internal = f"{tag}_ma"
        if self.type == "simple":
            def sma(w: WindowSpec) -> Column:
                frame = w.rowsBetween(1 - n, 0)
                return F.when(F.count(x).over(frame) == n, F.avg(x).over(frame))
            return Parts(natives=[(internal, sma)], outputs=[(internal, self.name)], halo=n - 1)
        return Parts(ewms=[Ewm(internal, 2.0 / (n + 1), x)], outputs=[(internal, self.name)])


class Momentum(Feature):
    """``MMT_{n}`` = x - x n rows earlier: a difference, null on the first n rows."""

    def __init__(self, window: int = 20, cal_col: str = "close", alias: str | None = None):
        self.window = _check_window(window)
        self.cal_col = cal_col
        self.name = alias or f"MMT_{window}"

    def needed_columns(self):
        return [self.cal_col]

    def output_names(self):
        return [self.name]

    def parts(self, tag):
        n, x = self.window, self.cal_col
        internal = f"{tag}_mmt"

        def mmt(w: WindowSpec) -> Column:
            return F.col(x) - F.lag(x, n).over(w)
        return Parts(natives=[(internal, mmt)], outputs=[(internal, self.name)], halo=n)


class MACD(Feature):
    """``MACD_{s}{l}`` = EMA(s) - EMA(l) and its span-9 signal ``ema9_MACD_{s}{l}``.

    The signal is ``ewm(MACD, 0.2)``; there is no histogram. ``s < l`` is not
    required.
    """

    SIGNAL_ALPHA = 0.2  # span 9

    def __init__(self, s_window: int = 12, l_window: int = 26, cal_col: str = "close"):
        self.s_window = _check_window(s_window, "s_window")
        self.l_window = _check_window(l_window, "l_window")
        self.cal_col = cal_col

    def needed_columns(self):
        return [self.cal_col]

    def output_names(self):
        tag = f"{self.s_window}{self.l_window}"
        return [f"MACD_{tag}", f"ema9_MACD_{tag}"]

    def parts(self, tag):
        s, l, x = self.s_window, self.l_window, self.cal_col
        line, signal = self.output_names()
        return Parts(
            ewms=[Ewm(f"{tag}_s", 2.0 / (s + 1), x), Ewm(f"{tag}_l", 2.0 / (l + 1), x),
                  Ewm(f"{tag}_signal", self.SIGNAL_ALPHA, f"{tag}_line")],
            derived=[Derived(f"{tag}_line", "diff", (f"{tag}_s", f"{tag}_l"))],
            outputs=[(f"{tag}_line", line), (f"{tag}_signal", signal)],
        )


class DMI(Feature):
    """Directional movement with ADX.

    ``up = high - prev_high``. The down-move is ``low - prev_low`` by default
    (``down_move="project"``) or Wilder's ``prev_low - low`` (``"wilder"``).
    ``plus_DM = up`` if ``up > down`` and ``up > 0``, else 0; ``minus_DM``
    mirrors it; ties, the first row and null moves give 0. True range is the
    greatest of ``high - low``, ``|high - prev_close|`` and ``|low - prev_close|``,
    skipping nulls. TR and both DMs are smoothed with ``ewm(., 1 / period)``;
    ``plus_DI`` and ``minus_DI`` are smoothed DM over smoothed TR times 100 (null
    on a zero TR); ``DX = 100 * |plus_DI - minus_DI| / (plus_DI + minus_DI)``
    (null on a zero sum) and ``ADX = ewm(DX, 1 / period)``.

    ``window`` only names scratch columns and changes no value. By default the
    feature keeps ``plus_DM``, ``minus_DM`` (unsmoothed) and ``ADX``; ``keep``
    selects other intermediate columns by name.
    """

    INTERMEDIATE = ("prev_high", "prev_low", "prev_close", "TR", "plus_DM", "minus_DM",
                    "TR_s", "plus_DM_s", "minus_DM_s", "plus_DI", "minus_DI", "DX", "ADX")

    def __init__(self, window: int = 11, high_col: str = "high", low_col: str = "low",
                 close_col: str = "close", down_move: str = "project", period: int = 14,
                 keep: Sequence[str] = ("plus_DM", "minus_DM", "ADX")):
        self.window = _check_window(window)
        self.period = _check_window(period, "period")
        if down_move not in ("project", "wilder"):
            raise ValueError("down_move must be 'project' or 'wilder'")
        unknown = [k for k in keep if k not in self.INTERMEDIATE]
        if unknown:
            raise ValueError(f"unknown DMI columns {unknown}")
        self.high_col, self.low_col, self.close_col = high_col, low_col, close_col
        self.down_move = down_move
        self.keep = list(keep)

    def needed_columns(self):
        return [self.high_col, self.low_col, self.close_col]

    def output_names(self):
        return list(self.keep)

    def _used(self) -> set[str]:
        """The kept columns and those that they are computed from."""
        moves = ("prev_high", "prev_low")
        sources = {"TR": ("prev_close",), "plus_DM": moves, "minus_DM": moves, "TR_s": ("TR",),
                   "plus_DM_s": ("plus_DM",), "minus_DM_s": ("minus_DM",), "plus_DI": ("plus_DM_s", "TR_s"),
                   "minus_DI": ("minus_DM_s", "TR_s"), "DX": ("plus_DI", "minus_DI"), "ADX": ("DX",)}
        used, waiting = set(), list(self.keep)
        while waiting:
            name = waiting.pop()
            if name not in used:
                used.add(name)
                waiting += sources.get(name, ())
        return used

    def parts(self, tag):
        h, lo, c = self.high_col, self.low_col, self.close_col
        n = {k: f"{tag}_{k}" for k in self.INTERMEDIATE}
        wilder = self.down_move == "wilder"

        def prev(col):
            return lambda w: F.lag(col, 1).over(w)

        def true_range(w):
            pc = F.col(n["prev_close"])
            return F.greatest(F.col(h) - F.col(lo), F.abs(F.col(h) - pc), F.abs(F.col(lo) - pc))

        def moves():
            up = F.col(h) - F.col(n["prev_high"])
            down = (F.col(n["prev_low"]) - F.col(lo)) if wilder else (F.col(lo) - F.col(n["prev_low"]))
            return up, down

        def plus_dm(w):
            up, down = moves()
            return F.when((up > down) & (up > 0), up).otherwise(F.lit(0.0))

        def minus_dm(w):
            up, down = moves()
            return F.when((down > up) & (down > 0), down).otherwise(F.lit(0.0))

        alpha = 1.0 / self.period
        used = self._used()
        natives = {"prev_high": prev(h), "prev_low": prev(lo), "prev_close": prev(c), "TR": true_range,
                   "plus_DM": plus_dm, "minus_DM": minus_dm}
        ewms = {"TR_s": "TR", "plus_DM_s": "plus_DM", "minus_DM_s": "minus_DM", "ADX": "DX"}
        derived = {"plus_DI": ("pct", "plus_DM_s", "TR_s"), "minus_DI": ("pct", "minus_DM_s", "TR_s"),
                   "DX": ("dx", "plus_DI", "minus_DI")}
        return Parts(
            natives=[(n[k], make) for k, make in natives.items() if k in used],
            ewms=[Ewm(n[k], alpha, n[x]) for k, x in ewms.items() if k in used],
            derived=[Derived(n[k], kind, (n[a], n[b])) for k, (kind, a, b) in derived.items() if k in used],
            outputs=[(n[k], k) for k in self.keep],
            halo=1,
        )


class SeriesFeature(Feature):
    """Base of user-defined features.

    A subclass sets ``lookback`` (rows of history it needs before a row) and
    ``outputs`` (a list of ``(name, spark type)``), and implements
    ``compute(pdf)``. ``compute`` receives a pandas DataFrame of one series
    (or a piece of it that starts ``lookback`` rows early) sorted by
    ``open_time``, and returns it with the output columns appended. Rows of the
    lookback are dropped afterwards, so ``compute`` must be causal.
    """

    lookback: int = 0
    outputs: list[tuple[str, T.DataType]] = []

    def compute(self, pdf: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def output_names(self):
        return [n for n, _ in self.outputs]


# --------------------------------------------------------------------------
# Engine


@dataclass
class FusedPlan:
    natives: list[tuple[str, NativeFn]]
    kernel: KernelPlan
    outputs: list[tuple[str, str]]
    halo: int


def fuse(features: Sequence[Feature], prefix: str = "__f") -> FusedPlan:
    natives, ewms, derived, outputs, halo = [], [], [], [], 0
    for i, feature in enumerate(features):
        p = feature.parts(f"{prefix}{i}")
        natives += p.natives
        ewms += p.ewms
        derived += p.derived
        outputs += p.outputs
        halo = max(halo, p.halo)
    return FusedPlan(natives, KernelPlan(tuple(ewms), tuple(derived)), outputs, halo)


_SUMMARY_FIELDS = [
    T.StructField("name", T.StringType()), T.StructField("has_value", T.BooleanType()),
    T.StructField("lead", T.LongType()), T.StructField("x0", T.DoubleType()),
    T.StructField("p", T.DoubleType()), T.StructField("q", T.DoubleType()),
    T.StructField("trail", T.LongType()), T.StructField("n", T.LongType()),
]
_STATE_FIELDS = [
    T.StructField("name", T.StringType()), T.StructField("defined", T.BooleanType()),
    T.StructField("y", T.DoubleType()), T.StructField("gap", T.LongType()),
]


def _states_of(states_pdf: pd.DataFrame | None) -> dict:
    if states_pdf is None or states_pdf.empty:
        return {}
    return {
        r.name: (bool(r.defined), float(r.y) if r.y == r.y and r.y is not None else float("nan"),
                 int(r.gap))
        for r in states_pdf.itertuples(index=False)
    }


def _one(fn):
    """Grouped-map form ``f(rows)``; PySpark reads a two-parameter function as ``f(key, rows)``."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return fn(rows, None)
    return run


def _two(fn):
    """Co-grouped form ``f(rows, states)``."""
    def run(rows: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
        return fn(rows, states)
    return run


def _summary_fn(kernel: KernelPlan, level: int, group_cols: list[str], order_col: str):
    inputs = kernel.inputs()

    def run(rows: pd.DataFrame, states: pd.DataFrame | None) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=group_cols + [f.name for f in _SUMMARY_FIELDS])
        rows = rows.sort_values(order_col, kind="stable")
        cols = float_columns(rows, inputs)
        out = []
        head = rows.iloc[0]
        for name, s in block_summaries(cols, kernel, _states_of(states), level):
            out.append([head[g] for g in group_cols]
                       + [name, s.has_value, s.lead, s.x0, s.p, s.q, s.trail, s.n])
        return pd.DataFrame(out, columns=group_cols + [f.name for f in _SUMMARY_FIELDS])

    return run


def _scan_fn(alphas: dict[str, float], series_cols: list[str]):
    def run(summaries: pd.DataFrame) -> pd.DataFrame:
        summaries = summaries.sort_values("blk", kind="stable")
        name = summaries["name"].iloc[0]
        alpha = alphas[name]
        state = UNDEFINED
        out = []
        for r in summaries.itertuples(index=False):
            out.append([getattr(r, c) for c in series_cols] + [r.blk, name, state[0], state[1], state[2]])
            s = Summary(bool(r.has_value), int(r.lead), float(r.x0) if r.x0 == r.x0 else float("nan"),
                        float(r.p), float(r.q), int(r.trail), int(r.n))
            state = advance(state, s, alpha)
        return pd.DataFrame(out, columns=series_cols + ["blk"] + [f.name for f in _STATE_FIELDS])

    return run


def _final_fn(kernel: KernelPlan, order_col: str, out_names: list[str]):
    inputs = kernel.inputs()

    def run(rows: pd.DataFrame, states: pd.DataFrame | None) -> pd.DataFrame:
        if rows.empty:
            return rows.assign(**{n: pd.Series(dtype="float64") for n in out_names})
        rows = rows.sort_values(order_col, kind="stable").reset_index(drop=True)
        values = evaluate(float_columns(rows, inputs), kernel, _states_of(states), 10**9)
        for n in out_names:
            rows[n] = values[n]
        return rows

    return run


def _with_doubles(schema: T.StructType, names: list[str]) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, T.DoubleType()) for n in names])


def run_fused(df: DataFrame, plan: FusedPlan, layout: Layout) -> DataFrame:
    """Apply a fused plan; adds the plan's internal output columns."""
    prepared = layout.prepare(df, plan.halo)
    w = layout.window()
    for name, make in plan.natives:
        prepared = prepared.withColumn(name, make(w))
    rows = prepared.where(~F.col("is_halo")).drop("is_halo")
    kernel = plan.kernel
    if not kernel.ewms and not kernel.derived:
        return rows
    group_cols = list(layout.group_cols)
    produced = [e.name for e in kernel.ewms] + [d.name for d in kernel.derived]
    out_schema = _with_doubles(rows.schema, produced)
    grouped = rows.groupBy(*group_cols)
    if not layout.scan:
        return grouped.applyInPandas(_one(_final_fn(kernel, layout.order_col, produced)), out_schema)

    # Series that fit in one block start from an undefined state and need no scan. The summary
    # passes read only the keys, the order and the smoothing inputs.
    multi = rows.where(F.col("series_rows") > layout.block_rows) if "series_rows" in rows.columns else rows
    multi = multi.select(*dict.fromkeys([*group_cols, layout.order_col, *kernel.inputs()]))
    grouped_multi = multi.groupBy(*group_cols)
    key_fields = [rows.schema[c] for c in group_cols]
    summary_schema = T.StructType(key_fields + _SUMMARY_FIELDS)
    state_schema = T.StructType(key_fields + _STATE_FIELDS)
    series_cols = list(layout.series_keys)
    states = None
    for level in range(1, kernel.depth() + 1):
        fn = _summary_fn(kernel, level, group_cols, layout.order_col)
        if states is None:
            summaries = grouped_multi.applyInPandas(_one(fn), summary_schema)
        else:
            summaries = grouped_multi.cogroup(states.groupBy(*group_cols)).applyInPandas(_two(fn), summary_schema)
        scanned = summaries.groupBy(*series_cols, "name").applyInPandas(
            _scan_fn(kernel.alphas(), series_cols), state_schema)
        states = scanned if states is None else states.unionByName(scanned)
    final = _final_fn(kernel, layout.order_col, produced)
    return grouped.cogroup(states.groupBy(*group_cols)).applyInPandas(_two(final), out_schema)


def _custom_fn(feature: SeriesFeature, order_col: str, names: list[str]):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order_col, kind="stable").reset_index(drop=True)
        result = feature.compute(rows.drop(columns=["is_halo"]).copy())
        result["is_halo"] = rows["is_halo"].to_numpy()
        return result[~result["is_halo"].astype(bool)][list(rows.columns) + names]

    return run


def run_custom(df: DataFrame, feature: SeriesFeature, layout: Layout) -> DataFrame:
    prepared = layout.prepare(df, feature.lookback)
    names = feature.output_names()
    schema = T.StructType(list(prepared.schema.fields) + [T.StructField(n, t) for n, t in feature.outputs])
    out = prepared.groupBy(*layout.group_cols).applyInPandas(
        _custom_fn(feature, layout.order_col, names), schema)
    return out.drop("is_halo")


class FeaturePipeline:
    """Apply features in order; later features see earlier outputs.

    ``transform`` returns the input columns followed by every feature's
    outputs in order. An empty list returns the input unchanged. Argument and
    column checks run before any Spark job starts.
    """

    def __init__(self, features: Sequence[Feature]):
        self.features = list(features)

    def output_names(self) -> list[str]:
        """Appended columns in order; a repeated name keeps its first position."""
        names: list[str] = []
        for f in self.features:
            names += [n for n in f.output_names() if n not in names]
        return names

    def check(self, columns: Sequence[str]) -> None:
        known = list(columns)
        for f in self.features:
            _require(known, f.needed_columns())
            known += f.output_names()

    def transform(self, df: DataFrame, layout: Layout | None = None) -> DataFrame:
        if not self.features:
            return df
        self.check(df.columns)
        layout = layout or Layout.whole_series()
        original = list(df.columns)
        work = df
        if layout.scan and "rn" not in work.columns:
            work = number_rows(work, list(layout.series_keys), "open_time")
        segment: list[Feature] = []
        made: set[str] = set()  # outputs of the segment: a feature that reads one starts the next
        tag = 0

        def flush(work, segment, tag):
            if not segment:
                return work
            plan = fuse(segment, prefix=f"__f{tag}_")
            work = run_fused(work, plan, layout)
            for internal, public in plan.outputs:
                if public in work.columns:
                    work = work.drop(public)
                work = work.withColumnRenamed(internal, public)
            return work

        for f in self.features:
            if isinstance(f, SeriesFeature):
                work = flush(work, segment, tag)
                tag += 1
                segment, made = [], set()
                work = run_custom(work, f, layout)
            else:
                if made & set(f.needed_columns()):
                    work = flush(work, segment, tag)
                    tag += 1
                    segment, made = [], set()
                segment.append(f)
                made |= set(f.output_names())
        work = flush(work, segment, tag)
        return work.select(*original, *[n for n in self.output_names() if n not in original])



def default_features() -> list[Feature]:
    """The production set: SMA and EMA at 5, 10, 20, 50, 200; momentum at 20, 50, 100, 200;
    MACD 12/26; DMI with window 11."""
    from candela.schema import DEFAULT_MA_WINDOWS, DEFAULT_MOMENTUM_WINDOWS

    return (
        [MA(n, "simple") for n in DEFAULT_MA_WINDOWS]
        + [MA(n, "exponential") for n in DEFAULT_MA_WINDOWS]
        + [Momentum(n) for n in DEFAULT_MOMENTUM_WINDOWS]
        + [MACD(12, 26), DMI(11)]
    )

