"""Smoothing kernels, block scan and interval parsing."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candela.functions.intervals import parse_interval
from candela.functions.smoothing import UNDEFINED, advance, forward, forward_loop, summarize, summarize_loop


def _same(a, b):
    return all((math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
               for x, y in zip(a, b))


def test_span_three_example():
    out, _ = forward([10, 12, 13, 9, 11, 16], 0.5)
    assert _same(out, [10, 11, 12, 10.5, 10.75, 13.375])


def test_null_gap_example():
    out, _ = forward([np.nan, 10, np.nan, 16], 1 / 3)
    assert math.isnan(out[0]) and math.isnan(out[2])
    assert math.isclose(out[1], 10) and round(out[3], 6) == 12.571429


values = st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False)), max_size=60)


@settings(max_examples=200, deadline=None)
@given(values, st.integers(1, 9), st.floats(0.01, 1.0))
def test_block_scan_equals_one_pass(xs, block, alpha):
    x = np.array([np.nan if v is None else v for v in xs], dtype="float64")
    whole, _ = forward(x, alpha)
    state, pieces = UNDEFINED, []
    for i in range(0, len(x), block):
        part = x[i:i + block]
        pieces.append(forward(part, alpha, state)[0])
        state = advance(state, summarize(part, alpha), alpha)
    joined = np.concatenate(pieces) if pieces else np.array([])
    assert _same(joined, whole)


@pytest.mark.parametrize("raw, interval, step", [
    ("1s", "1s", 1), ("15m", "15m", 900), ("4H", "4h", 14400), ("1d", "1d", 86400), (" 1h ", "1h", 3600)])
def test_intervals_accepted(raw, interval, step):
    assert parse_interval(raw) == (interval, step)


@pytest.mark.parametrize("raw", ["1w", "m", "0m", "1M", "15 m", "90", "", "-1m"])
def test_intervals_rejected(raw):
    with pytest.raises(ValueError):
        parse_interval(raw)


@settings(max_examples=200, deadline=None)
@given(values, st.floats(0.01, 1.0), st.booleans(), st.floats(-100, 100), st.integers(0, 5))
def test_vectorized_kernels_equal_the_loop(xs, alpha, defined, y0, gap):
    x = np.array([np.nan if v is None else v for v in xs], dtype="float64")
    state = (defined, y0 if defined else float("nan"), gap if defined else 0)
    fast, fast_state = forward(x, alpha, state)
    slow, slow_state = forward_loop(x, alpha, state)
    assert _same(fast, slow)
    assert fast_state[0] == slow_state[0] and fast_state[2] == slow_state[2]
    if fast_state[0]:
        assert math.isclose(fast_state[1], slow_state[1], rel_tol=1e-9, abs_tol=1e-9)
    a, b = summarize(x, alpha), summarize_loop(x, alpha)
    assert (a.has_value, a.lead, a.trail, a.n) == (b.has_value, b.lead, b.trail, b.n)
    assert _same([a.x0, a.p, a.q], [b.x0, b.p, b.q])


def test_long_series_with_gaps_matches_the_loop():
    rng = np.random.default_rng(7)
    x = 100 + np.cumsum(rng.normal(size=20_000))
    x[rng.random(20_000) < 0.05] = np.nan
    x[5000:5900] = np.nan
    for alpha in (2 / 201, 2 / 13, 0.2, 1 / 14, 2 / 3, 1.0):
        assert _same(forward(x, alpha)[0], forward_loop(x, alpha)[0])
