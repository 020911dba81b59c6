"""Work finding over the tables that the sinks write, day files named by symbol, and job reports."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.functions.smoothing import _linear_scan
from candela.plans import named
from candela.plans import targets as tg
from candela.schema import CANDLE_FIELDS
from candela.sources.files import stored_partitions, table_files
from candela.sources.sinks import write_days
from candela.sources.tables import read_day_files


def test_written_days_are_found_again(spark, data_dir, tmp_path):
    candles = named.clean_series(spark, data_dir).where("bar_interval = '4h'")
    days = candles.select("symbol", "bar_interval", "day").distinct()
    write_days(candles, str(tmp_path / "raw"))
    raw = table_files(spark, str(tmp_path / "raw"), "raw")
    calendar = days.withColumn("file_type", F.lit("parquet"))
    assert tg.missing_raw_days(calendar, raw).count() == 0
    assert tg.fetch_plan(calendar, raw, finished=days).count() == 0
    assert tg.feature_targets(raw).count() == days.count()
    both = stored_partitions(raw, raw.withColumn("layer", F.lit("features")))
    assert tg.feature_targets(both).count() == 0


def test_a_second_backfill_leaves_finished_days_alone(spark, data_dir):
    rows = named.backfill_restart(spark, data_dir).collect()
    first, second = ({(r.symbol, r.bar_interval, r.day): r.n_rows for r in rows if r.run == run} for run in (1, 2))
    assert set(second) < set(first)
    per_day = {"1m": 1440, "5m": 288, "15m": 96, "1h": 24, "4h": 6, "1d": 1}
    finished = {day for day, n in first.items() if n >= 0.99 * per_day.get(day[1], np.inf)}
    assert finished and not finished & set(second)
    assert {day for day, n in first.items() if n == 0} <= set(second)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_day_files_get_symbol_and_day_from_their_names(spark, data_dir, tmp_path, fmt):
    day = named.clean_series(spark, data_dir).where("bar_interval = '4h'").limit(1).toPandas()
    os.makedirs(tmp_path / "2025")
    for name in (f"aaausd_20250102.{fmt}", f"AAAUSD_20250103_07.{fmt}", f"notes.{fmt}"):
        file = tmp_path / "2025" / name
        fields = day[CANDLE_FIELDS]
        fields.to_parquet(file) if fmt == "parquet" else fields.to_csv(file, index=False)
    rows = read_day_files(spark, str(tmp_path), "4h", fmt).collect()
    assert sorted((r.symbol, r.bar_interval, str(r.day)) for r in rows) == [
        ("AAAUSD", "4h", "2025-01-02"), ("AAAUSD", "4h", "2025-01-03")]
    assert {r.close for r in rows} == {day.close[0]}


@pytest.mark.parametrize("coefficient", [1e-250, 0.05, 2 / 3, 0.99])
def test_short_smoothing_spans_need_no_row_loop(coefficient):
    add = np.random.default_rng(1).normal(size=10_000)
    expected, y = [], 3.0
    for value in add:
        y = coefficient * y + value
        expected.append(y)
    np.testing.assert_allclose(_linear_scan(np.full(10_000, coefficient), add, 3.0), expected, rtol=1e-9, atol=1e-12)


def test_jobs_store_their_reports(spark, data_dir):
    root = spark.sparkContext.getCheckpointDir()
    named.job_quality_report(spark, data_dir)
    named.frame_quarantine(spark, data_dir)
    named.job_backfill(spark, data_dir)

    def table(job, name):
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop)
        folders = [f.getPath().toString() for f in files if f.getPath().getName().startswith(job)]
        return spark.read.parquet(f"{folders[0]}/{name}")

    assert {r.status for r in table("quality-report", "alerts").select("status").collect()} <= {"empty", "incomplete"}
    assert table("quality-report", "pending").count() > 0
    counts, bad = table("frame-quarantine", "counts"), table("frame-quarantine", "quarantine")
    assert counts.agg(F.sum("n_frames")).first()[0] == bad.count() > 0
    assert table("backfill-report", "failed").count() > 0
    for name in ("empty", "alerts"):
        assert table("backfill-report", name).columns[:3] == ["symbol", "bar_interval", "day"]
