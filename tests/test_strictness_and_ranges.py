"""Malformed messages, gaps in dense days, long intervals, chained features and what scans read.

All messages and candles here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from candela.functions.intervals import interval_accepted, parse_interval
from candela.operators.clean import clean_series
from candela.operators.features import DMI, MA, MACD, FeaturePipeline, Momentum
from candela.operators.quality import missing_bars
from candela.operators.specs import validate_specs
from candela.plans import named
from candela.plans import targets as tg
from candela.schema import DAY_MS
from candela.sources.files import partition_names
from candela.sources.frames import closed_frames, frame_problems
from candela.sources.pages import decode_pages
from candela.sources.tables import FEATURE_SPECS_SCHEMA
from candela.streaming.ingest import frame_stream

DAY = dt.date(2025, 1, 1)
START = 1_735_689_600_000


def test_frames_need_json_objects_and_a_true_flag(spark):
    good = '{"k":{"t":1,"T":2,"s":"A","i":"1m","x":true}}'
    values = [good, good.replace("true", '"true"'), '{"k":"{\\"t\\":1,\\"s\\":\\"A\\",\\"i\\":\\"1m\\",\\"x\\":true}"}',
              f"{good} x", f"{good},{good}", good.replace("true", "false"), "[1]", "null", f"{good}]", f"{good}],[", f'{good[:-1]},"a":[1]}}']
    frames = spark.createDataFrame([(i, v, dt.datetime(2025, 1, 1)) for i, v in enumerate(values)],
                                   "ingest_seq long, value string, received_at timestamp")
    assert [r.ingest_seq for r in closed_frames(frames).collect()] == [0, 10]
    assert {r.ingest_seq: r.reason for r in frame_problems(frames).collect()} == {
        2: "no_kline", 3: "unparsable", 4: "unparsable", 6: "unparsable", 7: "unparsable",
        8: "unparsable", 9: "unparsable"}


@pytest.mark.parametrize("body, rows", [("[]", 0), ("[ROW]", 1), (" [ROW,ROW] ", 2), ("[null]", None), ("[ROW] x", None),
                                        ("[[1]]", None), ("{}", None), ("[ROW]]", None), ("[ROW]}", None),
                                        ('[ROW],"rows":[]', None), ("[ROW],[ROW]", None), ("", None)])
def test_pages_of_another_shape_fail(spark, body, rows):
    page = spark.createDataFrame(
        [(1, "A", "1m", DAY, 200, body.replace("ROW", str([1] * 12)))],
        "page_id long, symbol string, bar_interval string, day date, http_status int, body string")
    if rows is None:
        with pytest.raises(Exception):
            decode_pages(page).collect()
    else:
        assert len(decode_pages(page).collect()) == rows


def test_a_line_feed_after_a_name_makes_it_another(spark):
    rows = spark.createDataFrame([("15m",), ("15m\n",), ("raw/1m/2025/A_20250101.parquet\n",)], "t string")
    assert [r[0] for r in rows.select(interval_accepted(F.col("t"))).collect()] == [True, False, False]
    with pytest.raises(ValueError):
        parse_interval("15m\nx")
    assert not partition_names(rows.selectExpr("t as path", "1L as size_bytes")).where("valid").count()
    spec = spark.createDataFrame([(1, "s", 1, "ma", "simple", "20\n", None, None, "close")], FEATURE_SPECS_SCHEMA)
    assert [r.reason for r in validate_specs(spec).collect()] == ["bad_window"]


def test_missing_bars_of_a_full_second_by_second_day(spark):
    bars = spark.range(86_400).where("id not in (0, 500, 501, 86399)").select(
        F.lit("A").alias("symbol"), F.lit("1s").alias("bar_interval"), F.lit(DAY).alias("day"),
        (F.col("id") * 1000 + START).alias("open_time"))
    found = missing_bars(bars, START + 2 * DAY_MS).orderBy("gap_start").collect()
    assert [((r.gap_start - START) // 1000, r.n_missing) for r in found] == [(0, 1), (500, 2), (86_399, 1)]


def test_warm_up_of_intervals_above_a_day(spark):
    rows = spark.createDataFrame([("1m",), ("1h",), ("1d",), ("3d",)], "i string")
    assert [r[0] for r in rows.select(tg.lookback_days(F.col("i"))).collect()] == [1, 9, 201, 601]


def test_features_read_earlier_features(spark, data_dir):
    candles = clean_series(spark.read.parquet(os.path.join(data_dir, "candles.parquet")).where("bar_interval = '4h'"))
    chain = [MA(3, "exponential"), MA(3, cal_col="EMA_3"), MA(4, "exponential", cal_col="SMA_3"), MACD(3, 5),
             Momentum(2, cal_col="MACD_35")]
    steps = candles
    for feature in chain:
        steps = FeaturePipeline([feature]).transform(steps)
    names = ["symbol", "open_time", "SMA_3", "EMA_4", "MMT_2"]
    assert sorted(map(str, FeaturePipeline(chain).transform(candles).select(*names).collect())) == sorted(
        map(str, steps.select(*names).collect()))


def test_a_lag_needs_no_smoothing():
    assert not DMI(keep=("prev_high", "TR", "plus_DM")).parts("x").ewms
    assert len(DMI(keep=("plus_DI",)).parts("x").ewms) == 2


def test_a_stream_reads_one_table_and_not_its_neighbours(spark, data_dir, tmp_path):
    frames = spark.read.parquet(os.path.join(data_dir, "kline_frames.parquet"))
    frames.limit(3).coalesce(1).write.parquet(str(tmp_path / "kline_frames.parquet"))
    frames.limit(5).coalesce(1).write.parquet(str(tmp_path / "kline_frames_archive.parquet"))
    out = str(tmp_path / "out")
    frame_stream(spark, str(tmp_path / "kline_frames.parquet")).writeStream.format("parquet").option(
        "checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == 3


def test_the_refresh_reads_a_range_of_open_times(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")  # else the plan's text is cut
    plan = named._refresh_rows(named._t(spark, data_dir))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(open_time" in plan
