"""Numeric kernels of exponential smoothing with null handling.

``ewm(x, a)`` is the recurrence of an exponentially weighted mean without bias
adjustment::

    the first non-null x seeds y = x
    y = (1 - a) * y_prev + a * x                  for each later non-null x
    y = (k * y_prev + a * x) / (k + a),  k = (1 - a) ** (g + 1)
                                                  after g null rows
    a null x gives a null y, and the state carries over it

No window frame expresses this, so the engine runs it in pandas groups. A long
series is cut into blocks of rows. Each block reduces to a ``Summary``: how it
maps an incoming state to an outgoing one. Scanning the summaries of a series in
block order gives every block its incoming state, after which the blocks
compute their rows independently. The state is ``(defined, y, gap)``: whether a
value has been seen, the last value and the null rows since.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

State = tuple[bool, float, int]
UNDEFINED: State = (False, math.nan, 0)


@dataclass(frozen=True)
class Summary:
    """The effect of one block of rows on the smoothing state.

    ``lead`` null rows come first, then the first non-null value ``x0``. After
    it the block is affine in that row's output: ``y_out = p * y_first + q``.
    ``trail`` null rows end the block, and ``n`` is its length.
    """

    has_value: bool
    lead: int
    x0: float
    p: float
    q: float
    trail: int
    n: int


def _clean(x) -> list:
    arr = np.asarray(x, dtype="float64")
    return arr.tolist()


def forward_loop(x, alpha: float, state: State = UNDEFINED) -> tuple[np.ndarray, State]:
    """Row-by-row ``forward``: the plain statement of the recurrence."""
    values = _clean(x)
    out = [math.nan] * len(values)
    keep = 1.0 - alpha
    defined, y, gap = state
    for i, v in enumerate(values):
        if v != v:
            if defined:
                gap += 1
            continue
        if not defined:
            y = v
            defined = True
        elif gap == 0:
            y = keep * y + alpha * v
        else:
            k = keep ** (gap + 1)
            y = (k * y + alpha * v) / (k + alpha)
        gap = 0
        out[i] = y
    return np.asarray(out, dtype="float64"), (defined, y, gap)


def summarize_loop(x, alpha: float) -> Summary:
    """Row-by-row ``summarize``."""
    values = _clean(x)
    n = len(values)
    lead = 0
    while lead < n and values[lead] != values[lead]:
        lead += 1
    if lead == n:
        return Summary(False, n, math.nan, 1.0, 0.0, n, n)
    keep = 1.0 - alpha
    p, q, gap = 1.0, 0.0, 0
    for v in values[lead + 1:]:
        if v != v:
            gap += 1
            continue
        k = keep ** (gap + 1)
        a_coef = k / (k + alpha)
        b_coef = alpha * v / (k + alpha)
        p, q = a_coef * p, a_coef * q + b_coef
        gap = 0
    return Summary(True, lead, values[lead], p, q, gap, n)


# Most rows per vectorized step; a step ends earlier where its coefficient
# product gets too small to divide by.
_CHUNK = 4096
_TINY = 1e-200


def _linear_scan(coef: np.ndarray, add: np.ndarray, y0: float) -> np.ndarray:
    """``y[j] = coef[j] * y[j-1] + add[j]`` from ``y[-1] = y0``, in vectorized chunks.

    Within a chunk ``y[j] = P[j] * (y0 + sum(add[i] / P[i], i <= j))`` with
    ``P`` the running product of ``coef``. A zero coefficient (a reset) starts
    a new segment, and so does a product that gets too small.
    """
    m = len(coef)
    out = np.empty(m, dtype="float64")
    y = y0
    start = 0
    while start < m:
        end = min(m, start + _CHUNK)
        a, c = coef[start:end], add[start:end]
        zeros = np.flatnonzero(a == 0.0)
        if zeros.size:
            cut = start + int(zeros[0])
            if cut > start:
                end = cut
            else:
                out[start] = add[start]
                y = add[start]
                start += 1
                continue
            a, c = coef[start:end], add[start:end]
        prod = np.cumprod(a)
        usable = int(np.searchsorted(-prod, -_TINY, "right"))
        if usable:
            prod = prod[:usable]
            seg = prod * (y + np.cumsum(c[:usable] / prod))
        else:
            seg = a[:1] * y + c[:1]
        end = start + len(seg)
        out[start:end] = seg
        y = seg[-1]
        start = end
    return out


def _coefficients(values: np.ndarray, gaps: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    k = (1.0 - alpha) ** (gaps + 1.0)
    return k / (k + alpha), alpha * values / (k + alpha)


def forward(x, alpha: float, state: State = UNDEFINED) -> tuple[np.ndarray, State]:
    """Smooth ``x`` (NaN for null) from ``state``; return the outputs and the final state."""
    x = np.asarray(x, dtype="float64")
    n = len(x)
    out = np.full(n, np.nan)
    defined, y, gap = state
    idx = np.flatnonzero(~np.isnan(x))
    if idx.size == 0:
        return out, (defined, y, gap + n if defined else 0)
    gaps = np.empty(idx.size, dtype="float64")
    gaps[0] = idx[0] + (gap if defined else 0)
    gaps[1:] = np.diff(idx) - 1
    coef, add = _coefficients(x[idx], gaps, alpha)
    if not defined:
        coef[0], add[0], y = 0.0, x[idx[0]], 0.0
    values = _linear_scan(coef, add, y)
    out[idx] = values
    return out, (True, float(values[-1]), int(n - 1 - idx[-1]))


def summarize(x, alpha: float) -> Summary:
    """Reduce a block to its ``Summary``."""
    x = np.asarray(x, dtype="float64")
    n = len(x)
    idx = np.flatnonzero(~np.isnan(x))
    if idx.size == 0:
        return Summary(False, n, math.nan, 1.0, 0.0, n, n)
    p, q = 1.0, 0.0
    if idx.size > 1:
        coef, add = _coefficients(x[idx[1:]], np.diff(idx) - 1.0, alpha)
        q = float(_linear_scan(coef, add, 0.0)[-1])
        p = float(np.prod(coef))
    return Summary(True, int(idx[0]), float(x[idx[0]]), p, q, int(n - 1 - idx[-1]), n)


def advance(state: State, s: Summary, alpha: float) -> State:
    """The state after a block with summary ``s``, given the state before it."""
    defined, y, gap = state
    if not s.has_value:
        return (defined, y, gap + s.n if defined else 0)
    if defined:
        k = (1.0 - alpha) ** (gap + s.lead + 1)
        first = (k * y + alpha * s.x0) / (k + alpha)
    else:
        first = s.x0
    return (True, s.p * first + s.q, s.trail)


def nan_to_none(values: np.ndarray) -> list:
    """Python list with NaN replaced by ``None``, for Arrow output."""
    return [None if v != v else v for v in np.asarray(values, dtype="float64").tolist()]
