"""Feature jobs: compute indicator rows for target days with a bounded lookback.

A target is (series, day ``d``). Its rows are the clean rows of days
``d - n .. d`` (``n`` from ``lookback_days``); every recurrence restarts at the
first row read, and only day ``d`` is kept. Targets are independent: rows are
copied to each target whose warm-up reads them (the expansion happens on the
small target table), grouped by (series, target day), and all targets run in
parallel in one plan. A group holds at most ``n + 1`` days of one series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.features import Feature, FeaturePipeline, default_features
from candela.operators.series import Layout
from candela.plans.targets import DEFAULT_MAX_WINDOW, expand_lookback
from candela.schema import FEATURE_TABLE_COLUMNS, SERIES_KEYS
from candela.sources.sinks import write_days


def target_features(clean: DataFrame, targets: DataFrame, features: list[Feature] | None = None,
                    max_window: int = DEFAULT_MAX_WINDOW) -> DataFrame:
    """Feature rows of every target (series, ``day``) in ``targets``."""
    pipeline = FeaturePipeline(features if features is not None else default_features())
    reads = expand_lookback(targets.select(*SERIES_KEYS, F.col("day").alias("target_day")).distinct(),
                            max_window)
    rows = clean.join(reads.select(*SERIES_KEYS, "target_day", F.col("read_day").alias("day")),
                      [*SERIES_KEYS, "day"])
    layout = Layout.segments([*SERIES_KEYS, "target_day"], "open_time")
    out = pipeline.transform(rows, layout)
    columns = [c for c in FEATURE_TABLE_COLUMNS if c in out.columns] + [
        c for c in pipeline.output_names() if c not in FEATURE_TABLE_COLUMNS]
    return out.where(F.col("day") == F.col("target_day")).select(*columns)


def refresh_targets(clean: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """``(targets, empty series)`` of the daily refresh: yesterday for every series with rows."""
    yesterday = as_of.date() - dt.timedelta(days=1)
    targets = clean.where(F.col("day") == F.lit(yesterday)).select(*SERIES_KEYS).distinct().withColumn(
        "day", F.lit(yesterday))
    empty = clean.select(*SERIES_KEYS).distinct().join(targets, SERIES_KEYS, "left_anti").withColumn(
        "day", F.lit(yesterday))
    return targets, empty


def rebuild_targets(clean: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every (series, day) with clean rows in ``first..last``."""
    return clean.where(F.col("day").between(F.lit(first), F.lit(last))).select(*SERIES_KEYS, "day").distinct()


def write_features(rows: DataFrame, feature_root: str) -> None:
    """Replace the target days of the Parquet feature table; no rows, no write."""
    write_days(rows, feature_root, "parquet")
