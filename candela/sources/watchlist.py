"""The watchlist: which series to collect, validated and expanded into days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.intervals import interval_accepted, interval_normal, interval_step_sec
from candela.operators.clean import normal_symbol

FILE_TYPES = ("parquet", "csv")


def interval_steps(raw_intervals: DataFrame, column: str = "bar_interval") -> DataFrame:
    """One row per distinct interval string: its normal form, step and acceptance."""
    raw = raw_intervals.select(F.col(column).alias("raw")).distinct()
    return raw.select(
        "raw",
        interval_normal(F.col("raw")).alias("interval"),
        interval_step_sec(F.col("raw")).alias("step_sec"),
        interval_accepted(F.col("raw")).alias("accepted"),
    )


def validate_watchlist(watchlist: DataFrame) -> DataFrame:
    """Every entry with its normalized key, ``valid`` and the first failing ``reason``.

    Checks in order: ``bad_interval``, ``bad_file_type`` (not exactly parquet
    or csv), ``bad_tz`` (neither null nor UTC), ``inactive`` (active false;
    null counts as active) and ``duplicate`` (an entry passing the earlier
    checks with the same key and a lower series_id exists).
    """
    interval = interval_normal(F.col("bar_interval"))
    early = (
        F.when(interval.isNull(), "bad_interval")
        .when(~F.coalesce(F.col("file_type").isin(*FILE_TYPES), F.lit(False)), "bad_file_type")
        .when(F.col("tz").isNotNull() & (F.col("tz") != "UTC"), "bad_tz")
        .when(F.coalesce(~F.col("active"), F.lit(False)), "inactive")
    )
    base = watchlist.select(
        "series_id", normal_symbol(F.col("symbol")).alias("symbol"), interval.alias("bar_interval"),
        "since", "until", "file_type", early.alias("__early"),
    )
    order = Window.partitionBy("symbol", "bar_interval", F.col("__early").isNull()).orderBy("series_id")
    rank = F.row_number().over(order)
    reason = F.coalesce(F.col("__early"), F.when(rank > 1, F.lit("duplicate")))
    return base.select(
        "series_id", "symbol", "bar_interval", "since", "until", "file_type",
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


def valid_entries(watchlist: DataFrame) -> DataFrame:
    return validate_watchlist(watchlist).where("valid")


def day_calendar(watchlist: DataFrame, as_of: dt.date) -> DataFrame:
    """Every wanted day of every valid entry: since through until (or ``as_of``), inclusive."""
    entries = valid_entries(watchlist)
    end = F.coalesce(F.col("until"), F.lit(as_of))
    days = F.when(F.col("since") <= end, F.sequence(F.col("since"), end)).otherwise(
        F.array().cast("array<date>"))
    return entries.select(
        "symbol", "bar_interval", F.explode(days).alias("day"), "file_type",
    )
