"""Jobs over the engine's own tables. All candles, responses and messages here are made up for the tests."""

import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candela.operators import across
from candela.operators.clean import clean_series
from candela.operators.drift import feature_drift
from candela.operators.features import DMI, MA, FeaturePipeline, Momentum
from candela.operators.reconcile import resample_hourly
from candela.operators.series import Layout
from candela.plans import named
from candela.plans import targets as tg
from candela.plans.repair import repair_gaps
from candela.plans.table_cycle import run_table_cycle
from candela.schema import CANDLE_COLUMNS, CANDLE_SCHEMA, DAY_MS, FEATURE_TABLE_SCHEMA
from candela.session import new_work_dir
from candela.sources.stores import DayStore, VersionedDayStore
from candela.sources.tables import HISTORY_PAGES_SCHEMA, Tables

START = 1_735_689_600_000  # 2025-01-01
HOUR = 3_600_000
DAYS = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(5)]


def bar(day, hour, close=1.0, symbol="A", interval="1h", step=HOUR):
    t = START + day * DAY_MS + hour * step
    return [t, close, close + 1, close - 1, close, 5.0, t + step - 1, 5.0, 2, 1.0, 1.0, 0, symbol, interval,
            DAYS[day]]


def page(page_id, day, bars, status=200, symbol="a ", page_no=1):
    body = json.dumps([b[:12] for b in bars]) if status == 200 else "busy"
    at = dt.datetime(2025, 1, 9)
    return (page_id, symbol, "1h", DAYS[day], page_no, 1, START, START, 1000, status, body, at)


def candles(spark, rows):
    return spark.createDataFrame(rows, CANDLE_SCHEMA)


@pytest.fixture()
def stored(spark):
    """Day 0 is full, day 1 lacks bars, day 2 is absent, day 3 failed, day 4 is over by half."""
    return candles(spark, [bar(0, h) for h in range(24)] + [bar(1, h) for h in range(20)] + [bar(4, h) for h in range(12)])


def test_a_second_cycle_fetches_only_unfinished_days(spark, stored):
    calendar = spark.createDataFrame([("A", "1h", d, "csv") for d in DAYS], "symbol string, bar_interval string, day date, file_type string")
    pages = spark.createDataFrame(
        [page(1, 1, [bar(1, h, 7.0) for h in range(24)]), page(2, 2, [bar(2, h) for h in range(24)]),
         page(3, 3, [bar(3, h) for h in range(9)]), page(4, 3, [], 500, page_no=2), page(5, 0, [bar(0, 0, 9.0)])],
        HISTORY_PAGES_SCHEMA)
    raw = DayStore(spark, new_work_dir(spark, "raw"), CANDLE_SCHEMA, clean_series(stored))
    features = DayStore(spark, new_work_dir(spark, "features"), FEATURE_TABLE_SCHEMA)
    runs = [run_table_cycle(calendar, raw, features, pages, dt.datetime(2025, 1, 5, 12)) for _ in range(2)]
    first = {r.day.day: tuple(r)[3:] for r in runs[0].days.collect()}
    assert first == {1: (False, 24, 24, 0, 24), 2: (True, 20, 24, 0, 24), 3: (True, 0, 24, 0, 24),
                     4: (True, 0, 0, 0, 0), 5: (True, 12, 12, 0, 12)}
    assert {r.day.day: tuple(r)[3:] for r in runs[1].days.collect()} == {4: (True, 0, 0, 0, 0), 5: (True, 12, 12, 12, 12)}
    closes = {(r.day.day, r.close) for r in raw.rows_of(calendar).collect()}
    assert closes == {(1, 1.0), (2, 7.0), (3, 1.0), (5, 1.0)}  # a finished day takes nothing from responses


def test_repair_fills_holes_only_and_only_once(spark, stored):
    days = stored.select(*tg.DAY_KEYS).distinct()
    pages = spark.createDataFrame(
        [page(1, 1, [bar(1, h, 7.0) for h in range(15, 22)]), page(2, 1, [bar(1, 21, 8.0)], symbol="A"),
         page(3, 2, [bar(2, 0)])], HISTORY_PAGES_SCHEMA)
    store = DayStore(spark, new_work_dir(spark, "raw"), CANDLE_SCHEMA, clean_series(stored))
    as_of = START + 4 * DAY_MS + 13 * HOUR
    first = repair_gaps(store, days, pages, as_of)
    assert sorted((r.open_time - START - DAY_MS, r.close) for r in first.repaired.collect()) == [(20 * HOUR, 7.0), (21 * HOUR, 8.0)]
    assert [(r.day.day, r.n_missing) for r in first.missing.orderBy("day").collect()] == [(2, 2), (5, 1)]
    assert [r.day.day for r in store.written_days(days).collect()] == [2]
    second = repair_gaps(store, days, pages, as_of)
    assert second.repaired.isEmpty() and store.rows_of(days).count() == 24 + 22 + 12


def test_drift_names_changed_missing_and_extra_bars(spark):
    now = FeaturePipeline(named.default_features()).transform(
        candles(spark, [bar(d, h, 100.0 + h) for d in range(3) for h in range(4)])).select(*FEATURE_TABLE_SCHEMA.names).toPandas()
    then = now.astype(object).where(now.notna(), None)
    then = pd.concat([then, then.iloc[[5, 5]]], ignore_index=True)  # a bar stored three times
    then.loc[len(then) - 1, "EMA_20"] += 1.0                         # one of them with another value
    then.loc[0, "SMA_5"], then.loc[1, "close"] = 3.0, then.loc[1, "close"] * (1 + 1e-8)
    then = then.drop(index=[8, 9])                                   # two bars of the third day came later
    then.loc[10, "open_time"] += 1
    stored = spark.createDataFrame([tuple(r) for r in then.itertuples(index=False)], FEATURE_TABLE_SCHEMA)
    now = spark.createDataFrame([tuple(r) for r in now.astype(object).where(now.notna(), None).itertuples(index=False)], FEATURE_TABLE_SCHEMA)
    assert [tuple(r)[2:] for r in feature_drift(stored, now).orderBy("day").collect()] == [
        (DAYS[0], 4, 0, 0, 1, "SMA_5"), (DAYS[1], 4, 0, 0, 1, "EMA_20"), (DAYS[2], 2, 3, 1, 0, "")]
    assert feature_drift(now, now).isEmpty()


@pytest.mark.parametrize("block_rows", [3, 100_000])
def test_hourly_features_never_look_ahead(spark, block_rows):
    fine = [bar(0, h, 50.0 + h * h % 11, "B", "15m", HOUR // 4) for h in range(60) if not 20 <= h < 33]
    clean, features = candles(spark, fine), [MA(20, "exponential"), Momentum(2), DMI(keep=("ADX",))]
    layout = Layout.whole_series(block_rows=block_rows)
    out = across.with_hourly_features(clean, features, layout).toPandas().sort_values("open_time").reset_index(drop=True)
    hourly = resample_hourly(clean).drop("bar_interval").withColumnRenamed("source_interval", "bar_interval")
    hourly = FeaturePipeline(features).transform(hourly).toPandas()
    assert len(out) == len(fine)
    for row in out.itertuples():
        known = hourly[hourly.close_time < row.open_time].sort_values("open_time").tail(1)
        for name in ["open_time", "close", "EMA_20", "MMT_2", "ADX"]:
            expected, got = known[name].iloc[0] if len(known) else None, getattr(row, f"h_{name}")
            assert (pd.isna(expected) and pd.isna(got)) or got == pytest.approx(expected, rel=1e-12)
    early = across.with_hourly_features(candles(spark, fine[:30]), features, layout).toPandas().sort_values("open_time")
    pd.testing.assert_frame_equal(early.reset_index(drop=True), out.head(30), check_dtype=False)


def test_beta_is_null_where_the_market_stands_still(spark):
    rows = candles(spark, [bar(0, h, 5.0) for h in range(4)] + [bar(1, 0, 5.0, "B"), bar(1, 2, 6.0, "B")])
    assert [tuple(r) for r in across.market_beta(across.hourly_returns(rows)).collect()] == [("A", "1h", 3, 0.0, None)]


def test_feature_jobs_shuffle_only_the_days_that_a_target_reads(spark):
    rows = candles(spark, [bar(d, 0, symbol=s, interval="1m") for d in range(5) for s in ("A", "b")])
    targets = spark.createDataFrame([("A", "1m", DAYS[1]), ("B", "1m", DAYS[4])], "symbol string, bar_interval string, day date")
    read = tg.warm_up_rows(rows, targets)
    assert sorted((r.symbol, r.day.day) for r in read.collect()) == [("A", 1), ("A", 2), ("b", 4), ("b", 5)]
    plan = clean_series(read)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("hashpartitioning") < plan.index("BroadcastHashJoin")  # printed from the result down


def test_stores_read_a_day_from_the_base_until_it_is_written(spark, stored):
    store = DayStore(spark, new_work_dir(spark, "store"), CANDLE_SCHEMA, clean_series(stored))
    days = stored.select(*tg.DAY_KEYS).distinct()
    before = {r.day.day: r.n_bars for r in store.bar_counts().collect()}
    store.replace(candles(spark, [bar(1, 0, 3.0)]).select(*CANDLE_COLUMNS))
    assert before == {1: 24, 2: 20, 5: 12}
    assert {r.day.day: r.n_bars for r in store.bar_counts().collect()} == {1: 24, 2: 1, 5: 12}
    assert store.rows_of(days).where(F.col("close") == 3.0).count() == 1 and store.rows_of(days).count() == 37


def test_the_cycle_writes_no_file_for_each_day(spark, tmp_path):
    rows = candles(spark, [bar(d, h, symbol=f"S{s}") for d in range(5) for h in range(2) for s in range(12)])
    rows.write.parquet(f"{tmp_path}/candles.parquet")
    spark.createDataFrame([], FEATURE_TABLE_SCHEMA).write.parquet(f"{tmp_path}/feature_rows.parquet")
    raw, _ = named._cycle_tables(Tables(spark, str(tmp_path)))
    raw.replace(clean_series(rows))
    files = [f for f in raw.rows_of(rows.select(*tg.DAY_KEYS).distinct()).inputFiles() if raw.root.split(":")[-1] in f]
    assert 0 < len(files) < 60 and raw.rows_of(rows.select(*tg.DAY_KEYS)).count() == 120


def test_a_versioned_store_reads_the_last_write_of_each_day(spark, stored):
    store = VersionedDayStore(spark, new_work_dir(spark, "store"), CANDLE_SCHEMA, clean_series(stored))
    days = stored.select(*tg.DAY_KEYS).distinct()
    store.replace(candles(spark, [bar(1, h, 3.0) for h in range(3)] + [bar(2, 0, 3.0)]))
    store.replace(candles(spark, [bar(1, 0, 4.0)]))
    store.replace(candles(spark, []))
    candles(spark, [bar(0, 0, 5.0)]).write.parquet(f"{store.root}/rows/version=4")  # a write that was cut off
    assert {r.day.day: r.n_bars for r in store.bar_counts().collect()} == {1: 24, 2: 1, 3: 1, 5: 12}
    assert {(r.day.day, r.close) for r in store.rows_of(days).collect()} == {(1, 1.0), (2, 4.0), (5, 1.0)}
    assert [r.day.day for r in store.written_days(days).collect()] == [2]
    store.replace(candles(spark, [bar(4, 0, 6.0)]))
    assert store.written(days).count() == 2
