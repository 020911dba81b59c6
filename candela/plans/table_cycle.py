"""The daily cycle over the engine's own tables.

The work is found by counting bars in the raw and the feature table, so it needs no file listing and
no note of earlier runs. A run that was cut off, or days that came in late, are simply found again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.intervals import interval_step_sec
from candela.plans.backfill import COMPLETE_RATIO, run_backfill
from candela.plans.feature_jobs import target_features
from candela.plans.targets import DAY_KEYS, read_days_of
from candela.session import stored_copy
from candela.sources.stores import DayStore


@dataclass
class Cycle:
    fetched: DataFrame  # days that it tried to fetch
    days: DataFrame     # each day fetched or built: ``fetch``, and the bars before and after


def unfinished_days(calendar: DataFrame, counts: DataFrame) -> DataFrame:
    """Wanted days with fewer than 99% of a full day's bars; ``counts`` has ``n_raw`` per stored day."""
    full = F.lit(86_400) / interval_step_sec(F.col("bar_interval"))
    wanted = calendar.select(*DAY_KEYS).distinct().join(counts, DAY_KEYS, "left")
    return wanted.where(F.coalesce("n_raw", F.lit(0)) < full * COMPLETE_RATIO).select(*DAY_KEYS)


def run_table_cycle(calendar: DataFrame, raw: DayStore, features: DayStore, pages: DataFrame, as_of: dt.datetime,
                    report_root: str | None = None) -> Cycle:
    """Fetch the unfinished days of ``calendar``, then build the features that are out of date.

    A day that yields bars is replaced by them; one whose request failed or that has no bars stays as
    it is. Features are built for the days replaced, and for every stored day of any series whose
    feature rows are not as many as its bars. ``run_backfill`` reports the failed, empty and
    incomplete days to ``report_root``.
    """
    spark = raw.spark
    raw_before = stored_copy(raw.bar_counts("n_raw"), "raw-counts")
    features_before = stored_copy(features.bar_counts("n_features"), "feature-counts")
    fetched = stored_copy(unfinished_days(calendar, raw_before), "unfinished-days")

    plan = fetched.withColumn("file_type", F.lit("parquet"))
    written = run_backfill(spark, plan, pages, as_of, {"parquet": raw}, report_root).written
    replaced = stored_copy(written.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("n_raw")), "replaced-days")
    raw_after = raw_before.join(replaced, DAY_KEYS, "left_anti").unionByName(replaced)

    known = raw_after.join(features_before, DAY_KEYS, "left").join(
        replaced.select(*DAY_KEYS, F.lit(True).alias("__new")), DAY_KEYS, "left")
    stale = F.col("__new") | (F.coalesce("n_features", F.lit(0)) != F.col("n_raw"))
    targets = stored_copy(known.where(stale).select(*DAY_KEYS), "feature-targets")
    clean = raw.rows_of(stored_copy(read_days_of(targets), "feature-reads"))
    features.replace(target_features(clean, targets))
    built = features.written(targets).groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("__built"))

    touched = fetched.withColumn("__fetch", F.lit(True)).join(targets.withColumn("__target", F.lit(True)), DAY_KEYS, "full")
    counted = touched.join(raw_before.withColumnRenamed("n_raw", "__before"), DAY_KEYS, "left").join(
        raw_after, DAY_KEYS, "left").join(features_before, DAY_KEYS, "left").join(built, DAY_KEYS, "left")

    def number(*columns):
        return F.coalesce(*columns, F.lit(0)).cast("bigint")

    return Cycle(fetched, stored_copy(counted.select(
        *DAY_KEYS, F.coalesce("__fetch", F.lit(False)).alias("fetch"), number("__before").alias("raw_before"),
        number("n_raw").alias("raw_after"), number("n_features").alias("features_before"),
        number("__built", "n_features").alias("features_after")), "cycle-days"))
