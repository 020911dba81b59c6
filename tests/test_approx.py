"""Approximate summaries against exact values, within their stated error bounds."""

import math

import pandas as pd

from candela.plans import named
from candela.plans.reference import reference_sql

from .conftest import duck


def test_daily_bar_estimates_within_five_percent(spark, data_dir):
    exact = duck(data_dir).execute(
        "SELECT upper(trim(symbol)) AS symbol, bar_interval, "
        "DATE '1970-01-01' + CAST(floor(open_time / 86400000) AS INTEGER) AS day, "
        "count(*) AS n, count(DISTINCT open_time) AS k FROM candles GROUP BY ALL").df()
    got = named.approx_daily_bar_counts(spark, data_dir).toPandas()
    exact["day"], got["day"] = pd.to_datetime(exact["day"]), pd.to_datetime(got["day"])
    both = exact.merge(got, on=["symbol", "bar_interval", "day"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    assert (both["n"] == both["n_rows"]).all()
    assert ((both["est_bars"] - both["k"]).abs() <= 0.05 * both["k"]).all()


def test_close_quantiles_hold_a_rank_within_tolerance(spark, data_dir):
    clean = duck(data_dir).execute(reference_sql("clean_series")).df()
    checked = 0
    for r in named.approx_close_quantiles(spark, data_dir).toPandas().itertuples():
        closes = sorted(clean[(clean.symbol == r.symbol) & (clean.bar_interval == r.bar_interval)].close.dropna())
        n = len(closes)
        assert n == r.n
        for p, value in ((0.01, r.q01), (0.5, r.q50), (0.99, r.q99)):
            if n == 0:
                assert value is None or math.isnan(value)
                continue
            feasible = [k for k in range(1, n + 1) if abs(k - p * n) <= 0.01 * n]
            if not feasible:
                continue  # the bound admits no rank for so few values
            assert any(closes[k - 1] == value for k in feasible), (r.symbol, r.bar_interval, p)
            checked += 1
    assert checked > 0


def test_lateness_quantiles_hold_a_rank_within_tolerance(spark, data_dir):
    lateness = duck(data_dir).execute("""
        WITH f AS (SELECT * FROM kline_frames WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                                                         ELSE false END)
        SELECT upper(trim(json_extract_string(value, '$.k.s'))) AS symbol,
               json_extract_string(value, '$.k.i') AS bar_interval,
               epoch_ms(received_at) - (TRY_CAST(json_extract_string(value, '$.k.T') AS BIGINT) + 1) AS late
        FROM f WHERE json_type(value, '$.k') = 'OBJECT' AND json_extract_string(value, '$.k.x') = 'true'
          AND json_extract_string(value, '$.k.s') IS NOT NULL AND json_extract_string(value, '$.k.i') IS NOT NULL
          AND TRY_CAST(json_extract_string(value, '$.k.t') AS BIGINT) IS NOT NULL
          AND TRY_CAST(json_extract_string(value, '$.k.T') AS BIGINT) IS NOT NULL""").df()
    checked = 0
    for r in named.approx_lateness_quantiles(spark, data_dir).toPandas().itertuples():
        values = sorted(lateness[(lateness.symbol == r.symbol) & (lateness.bar_interval == r.bar_interval)].late)
        n = len(values)
        assert n == r.n_frames
        for p, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            feasible = [k for k in range(1, n + 1) if abs(k - p * n) <= 0.01 * n]
            if feasible:
                assert any(values[k - 1] == value for k in feasible), (r.symbol, r.bar_interval, p)
                checked += 1
    assert checked > 0
