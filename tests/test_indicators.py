"""Indicators on small series built here: the worked six-bar example and edge cases."""

import random

import pytest

from candela.operators.features import DMI, MA, MACD, FeaturePipeline, Momentum
from candela.operators.series import Layout

HIGH = [11, 13, 13, 12, 14, 17]
LOW = [9, 10, 12, 8, 10, 11]
CLOSE = [10, 12, 13, 9, 11, 16]
SCHEMA = "symbol string, bar_interval string, open_time long, high double, low double, close double"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def example(spark, symbol="AAA", start=0):
    return [(symbol, "1m", start + i * 60_000, float(h), float(lo), float(c))
            for i, (h, lo, c) in enumerate(zip(HIGH, LOW, CLOSE))]


def column(df, name, symbol="AAA"):
    rows = df.where(f"symbol = '{symbol}'").orderBy("open_time").select(name).collect()
    return [None if r[0] is None else round(r[0], 6) for r in rows]


ALL = [MA(3), MA(3, "exponential"), Momentum(2), MACD(),
       DMI(keep=("TR", "TR_s", "plus_DM", "minus_DM", "plus_DI", "minus_DI", "DX", "ADX"))]


@pytest.mark.parametrize("block_rows", [1, 2, 4, 100])
def test_worked_example(spark, block_rows):
    out = FeaturePipeline(ALL).transform(frame(spark, example(spark)), Layout.whole_series(block_rows=block_rows))
    assert column(out, "SMA_3") == [None, None, 11.666667, 11.333333, 11, 12]
    assert column(out, "EMA_3") == [10, 11, 12, 10.5, 10.75, 13.375]
    assert column(out, "MMT_2") == [None, None, 3, -3, -2, 7]
    assert column(out, "MACD_1226") == [0, 0.159544, 0.362497, 0.198286, 0.226916, 0.645621]
    assert column(out, "ema9_MACD_1226") == [0, 0.031909, 0.098026, 0.118078, 0.139846, 0.241001]
    assert column(out, "TR") == [2, 3, 1, 5, 5, 6]
    assert column(out, "TR_s") == [2, 2.071429, 1.994898, 2.209548, 2.408866, 2.665376]
    assert column(out, "plus_DM") == [0, 2, 0, 0, 0, 3]
    assert column(out, "minus_DM") == [0, 0, 2, 0, 0, 0]
    assert column(out, "plus_DI") == [0, 6.896552, 6.649616, 5.574798, 4.748268, 12.024391]
    assert column(out, "minus_DI") == [0, 0, 7.161125, 6.003629, 5.11352, 4.291306]
    assert column(out, "DX") == [None, 100, 3.703704, 3.703704, 3.703704, 47.396595]
    assert column(out, "ADX") == [None, 100, 93.121693, 86.734694, 80.803909, 78.417672]


def test_wilder_sign(spark):
    out = FeaturePipeline([DMI(down_move="wilder")]).transform(frame(spark, example(spark)))
    assert column(out, "plus_DM") == [0, 2, 0, 0, 2, 3]
    assert column(out, "minus_DM") == [0, 0, 0, 4, 0, 0]
    assert column(out, "ADX") == [None, 100, 100, 95.69646, 88.971305, 84.727836]


def test_series_shorter_than_window(spark):
    out = FeaturePipeline([MA(20), Momentum(20)]).transform(frame(spark, example(spark)))
    assert column(out, "SMA_20") == [None] * 6
    assert column(out, "MMT_20") == [None] * 6


def test_null_close_in_ema(spark):
    rows = [("AAA", "1m", i * 60_000, 1.0, 1.0, c) for i, c in enumerate([None, 10.0, None, 16.0])]
    out = FeaturePipeline([MA(5, "exponential")]).transform(frame(spark, rows), Layout.whole_series(block_rows=1))
    assert column(out, "EMA_5") == [None, 10, None, 12.571429]


def test_flat_bars_give_null_indicators(spark):
    rows = [("FLAT", "1m", i * 60_000, 5.0, 5.0, 5.0) for i in range(6)]
    out = FeaturePipeline([DMI(keep=("plus_DI", "minus_DI", "DX", "ADX"))]).transform(frame(spark, rows))
    for name in ("plus_DI", "minus_DI", "DX", "ADX"):
        assert column(out, name, "FLAT") == [None] * 6


def test_series_do_not_affect_each_other_and_ignore_order(spark):
    # Two series with time gaps in one shuffled frame.
    rows = example(spark, "AAA") + example(spark, "BBB", start=7 * 86_400_000)
    rows = [(s, b, t * (3 if s == "BBB" else 1), h, lo, c) for s, b, t, h, lo, c in rows]
    random.Random(3).shuffle(rows)
    out = FeaturePipeline(ALL).transform(frame(spark, rows), Layout.whole_series(block_rows=2))
    alone = FeaturePipeline(ALL).transform(frame(spark, example(spark)))
    for name in ("SMA_3", "EMA_3", "MACD_1226", "ema9_MACD_1226", "ADX"):
        assert column(out, name, "BBB") == column(alone, name)
        assert column(out, name, "AAA") == column(alone, name)


def test_argument_checks_run_before_any_job():
    for bad in (0, -1, 2.5, "20", True):
        with pytest.raises(ValueError):
            MA(bad)
    with pytest.raises(ValueError):
        MA(5, "weighted")
    with pytest.raises(ValueError):
        MACD(12, 0)


def test_missing_column_raises_key_error(spark):
    with pytest.raises(KeyError):
        FeaturePipeline([MA(3, cal_col="vwap")]).transform(frame(spark, example(spark)))


def test_empty_pipeline_is_identity(spark):
    df = frame(spark, example(spark))
    assert FeaturePipeline([]).transform(df) is df
