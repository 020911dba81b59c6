"""Brute-force indicator definitions: one series at a time, row by row, in plain Python.

These restate the indicator formulas directly, without blocks, scans or Spark,
as the reference the engine is tested against.
"""

from __future__ import annotations

import math

import pandas as pd

NAN = float("nan")


def isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def ewm(xs, a):
    out, y, seen, gap = [], None, False, 0
    for x in xs:
        if isnull(x):
            out.append(None)
            if seen:
                gap += 1
            continue
        if not seen:
            y, seen = x, True
        else:
            k = (1 - a) ** (gap + 1)
            y = (k * y + a * x) / (k + a)
        gap = 0
        out.append(y)
    return out


def sma(xs, n):
    out = []
    for i in range(len(xs)):
        win = xs[max(0, i - n + 1): i + 1]
        out.append(sum(win) / n if len(win) == n and not any(isnull(v) for v in win) else None)
    return out


def mmt(xs, n):
    return [None if i < n or isnull(xs[i]) or isnull(xs[i - n]) else xs[i] - xs[i - n] for i in range(len(xs))]


def lag(xs, n=1):
    return ([None] * n + list(xs))[: len(xs)]


def sub(a, b):
    return None if isnull(a) or isnull(b) else a - b


def dmi_columns(high, low, close, wilder=False):
    ph, pl, pc = lag(high), lag(low), lag(close)
    tr = []
    for h, lo, c in zip(high, low, pc):
        terms = [t for t in (sub(h, lo), None if isnull(sub(h, c)) else abs(h - c),
                             None if isnull(sub(lo, c)) else abs(lo - c)) if not isnull(t)]
        tr.append(max(terms) if terms else None)
    plus, minus = [], []
    for h, lo, a, b in zip(high, low, ph, pl):
        up = sub(h, a)
        down = sub(b, lo) if wilder else sub(lo, b)
        ok = not isnull(up) and not isnull(down)
        plus.append(up if ok and up > down and up > 0 else 0.0)
        minus.append(down if ok and down > up and down > 0 else 0.0)
    a = 1 / 14
    tr_s, p_s, m_s = ewm(tr, a), ewm(plus, a), ewm(minus, a)

    def pct(x, y):
        return None if isnull(x) or isnull(y) or y == 0 else 100 * x / y

    pdi = [pct(x, y) for x, y in zip(p_s, tr_s)]
    mdi = [pct(x, y) for x, y in zip(m_s, tr_s)]
    dx = [None if isnull(p) or isnull(m) or p + m == 0 else 100 * abs(p - m) / (p + m) for p, m in zip(pdi, mdi)]
    return {"prev_high": ph, "prev_low": pl, "prev_close": pc, "TR": tr, "plus_DM": plus, "minus_DM": minus,
            "TR_s": tr_s, "plus_DM_s": p_s, "minus_DM_s": m_s, "plus_DI": pdi, "minus_DI": mdi, "DX": dx,
            "ADX": ewm(dx, a)}


def default_features(pdf: pd.DataFrame) -> dict[str, list]:
    """The 19 default feature columns of one series sorted by open_time."""
    close = [None if isnull(v) else float(v) for v in pdf["close"]]
    high = [None if isnull(v) else float(v) for v in pdf["high"]]
    low = [None if isnull(v) else float(v) for v in pdf["low"]]
    out = {}
    for n in (5, 10, 20, 50, 200):
        out[f"SMA_{n}"] = sma(close, n)
    for n in (5, 10, 20, 50, 200):
        out[f"EMA_{n}"] = ewm(close, 2 / (n + 1))
    for n in (20, 50, 100, 200):
        out[f"MMT_{n}"] = mmt(close, n)
    line = [sub(a, b) for a, b in zip(ewm(close, 2 / 13), ewm(close, 2 / 27))]
    out["MACD_1226"] = line
    out["ema9_MACD_1226"] = ewm(line, 0.2)
    d = dmi_columns(high, low, close)
    out["plus_DM"], out["minus_DM"], out["ADX"] = d["plus_DM"], d["minus_DM"], d["ADX"]
    return out


def per_series(clean: pd.DataFrame, compute, keys=("symbol", "bar_interval")) -> pd.DataFrame:
    """Apply ``compute(series_df) -> dict of columns`` to every series and stack the results."""
    parts = []
    for _, g in clean.groupby(list(keys), sort=False):
        g = g.sort_values("open_time").reset_index(drop=True)
        cols = compute(g)
        parts.append(g.assign(**{k: pd.Series(v, dtype="float64") for k, v in cols.items()}))
    return pd.concat(parts, ignore_index=True) if parts else clean.iloc[0:0]
