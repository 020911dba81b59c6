"""Compare a Spark result with a pandas reference as multisets of rows."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    import datetime as dt
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        v = pd.Timestamp(v)
        return v.strftime("%Y-%m-%d") if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d")
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    def one(v):
        if v is None:
            return (0, 0.0, "")
        if isinstance(v, bool):
            return (1, float(v), "")
        if isinstance(v, (int, float)):
            return (1, round(float(v), 4), "")
        return (2, 0.0, str(v))
    return tuple(one(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, label=""):
    cols = list(expected.columns)
    assert list(actual.columns) == cols, f"{label}: columns {list(actual.columns)} != {cols}"
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    if keys:
        idx = [cols.index(k) for k in keys]
        a = sorted(rows_of(actual, cols), key=lambda r: _key([r[i] for i in idx]))
        e = sorted(rows_of(expected, cols), key=lambda r: _key([r[i] for i in idx]))
    else:
        a = sorted(rows_of(actual, cols), key=_key)
        e = sorted(rows_of(expected, cols), key=_key)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{label}: {len(bad)} differing rows, first: {bad[0]}"
