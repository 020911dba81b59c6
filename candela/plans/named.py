"""Named plans over a data folder: each is a function of ``(spark, data_dir)``.

``data_dir`` holds the stored tables (``candles``, ``kline_frames``,
``history_pages``, ``stored_files``, ``watchlist``, ``feature_specs``).
Plans that write (sinks and jobs) write into a fresh folder under the
session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.days import utc_day
from candela.operators import across, drift, quality, reconcile
from candela.operators.clean import clean_series as _clean_series
from candela.operators.clean import dedupe_keep_last as _dedupe_keep_last
from candela.operators.clean import normal_symbol, with_series_key
from candela.operators.features import DMI, MA, MACD, FeaturePipeline, Momentum, SeriesFeature, default_features
from candela.operators.specs import features_for_set, validate_specs
from candela.plans import backfill as bf
from candela.plans import feature_jobs as fj
from candela.plans import targets as tg
from candela.plans.repair import repair_gaps, stream_gaps
from candela.plans.table_cycle import run_table_cycle
from candela.schema import (BAR_KEY, CANDLE_COLUMNS, CANDLE_SCHEMA, DEFAULT_MA_WINDOWS, DEFAULT_MOMENTUM_WINDOWS,
                            FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA)
from candela.session import new_work_dir, stored_copy
from candela.sources import files as fl
from candela.sources import frames as fr
from candela.sources import pages as pg
from candela.sources.sinks import read_days, write_report
from candela.sources.stores import DayStore, VersionedDayStore
from candela.sources.tables import Tables
from candela.sources.watchlist import day_calendar as _day_calendar
from candela.sources.watchlist import interval_steps, validate_watchlist

# Parameters of the daily cycle: the moment the jobs run, and the range of a
# forced rebuild and of a day-range scan.
AS_OF = dt.datetime(2025, 3, 31, 18, 0)
AS_OF_MS = int(AS_OF.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
REBUILD_FIRST, REBUILD_LAST = dt.date(2025, 3, 20), dt.date(2025, 3, 30)
SCAN_FIRST, SCAN_LAST = dt.date(2025, 3, 1), dt.date(2025, 3, 7)

KEY = list(BAR_KEY)


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ----------------------------------------------------------------------------
# Cleaning and series


def clean_series(spark, data_dir):
    return _clean_series(_t(spark, data_dir).candles)


def _pipeline(spark, data_dir, features, keep=("close",)):
    clean = _clean_series(_t(spark, data_dir).candles)
    out = FeaturePipeline(features).transform(clean)
    names = FeaturePipeline(features).output_names()
    return out.select(*KEY, *keep, *names)


def sma(spark, data_dir):
    return _pipeline(spark, data_dir, [MA(n, "simple") for n in DEFAULT_MA_WINDOWS])


def ema(spark, data_dir):
    return _pipeline(spark, data_dir, [MA(n, "exponential") for n in DEFAULT_MA_WINDOWS])


def momentum(spark, data_dir):
    return _pipeline(spark, data_dir, [Momentum(n) for n in DEFAULT_MOMENTUM_WINDOWS])


def macd_line(spark, data_dir):
    out = _pipeline(spark, data_dir, [MACD(12, 26)])
    return out.select(*KEY, "close", "MACD_1226")


def macd_signal(spark, data_dir):
    return _pipeline(spark, data_dir, [MACD(12, 26)])


def previous_bar(spark, data_dir):
    return _pipeline(spark, data_dir, [DMI(keep=("prev_high", "prev_low", "prev_close"))],
                     keep=("high", "low", "close"))


def true_range(spark, data_dir):
    return _pipeline(spark, data_dir, [DMI(keep=("TR",))], keep=())


def directional_movement(spark, data_dir):
    return _pipeline(spark, data_dir, [DMI(keep=("plus_DM", "minus_DM"))], keep=())


def wilder_smoothing(spark, data_dir):
    return _pipeline(spark, data_dir, [DMI(keep=("TR_s", "plus_DM_s", "minus_DM_s"))], keep=())


def directional_indicators(spark, data_dir):
    return _pipeline(spark, data_dir, [DMI(keep=("plus_DI", "minus_DI"))], keep=())


def dx(spark, data_dir):
    """Directional index: how far apart the two directional indicators are, before smoothing."""
    return _pipeline(spark, data_dir, [DMI(keep=("DX",))], keep=())


def adx(spark, data_dir):
    return _pipeline(spark, data_dir, [DMI(keep=("ADX",))], keep=())


def dmi(spark, data_dir):
    return _pipeline(spark, data_dir, [DMI(11)], keep=("high", "low", "close"))


def dmi_wilder(spark, data_dir):
    return _pipeline(spark, data_dir, [DMI(11, down_move="wilder")], keep=("high", "low", "close"))


def feature_table(spark, data_dir):
    clean = _clean_series(_t(spark, data_dir).candles)
    return FeaturePipeline(default_features()).transform(clean).select(*FEATURE_TABLE_COLUMNS)


def feature_chain(spark, data_dir, spec_set: str = "short"):
    t = _t(spark, data_dir)
    features = features_for_set(t.feature_specs, spec_set)
    clean = _clean_series(t.candles)
    pipeline = FeaturePipeline(features)
    return pipeline.transform(clean).select(*KEY, "close", *pipeline.output_names())


def feature_spec_validation(spark, data_dir):
    return validate_specs(_t(spark, data_dir).feature_specs)


class OneBarReturn(SeriesFeature):
    """Sample user feature: ``ret_1 = close / prev_close - 1`` with a one-bar lookback.

    Null on the first row, when either close is null, or when prev_close is 0.
    """

    lookback = 1

    def __init__(self):
        from pyspark.sql import types as T
        self.outputs = [("ret_1", T.DoubleType())]

    def compute(self, pdf):
        import numpy as np
        close = pdf["close"].astype("float64")
        prev = close.shift(1)
        with np.errstate(divide="ignore", invalid="ignore"):
            ret = close / prev - 1.0
        pdf["ret_1"] = ret.where(prev != 0)
        return pdf


def custom_feature(spark, data_dir):
    return _pipeline(spark, data_dir, [OneBarReturn()])


def ordered_bars(spark, data_dir):
    return quality.ordered_bars(_clean_series(_t(spark, data_dir).candles))


# ----------------------------------------------------------------------------
# Stored-table checks


def daily_completeness(spark, data_dir):
    return quality.daily_completeness(_t(spark, data_dir).candles)


def _calendar(t: Tables) -> DataFrame:
    return _day_calendar(t.watchlist, AS_OF.date())


def completeness_alerts(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.completeness_alerts(_calendar(t), t.candles)


def completeness_rollup(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.completeness_rollup(_calendar(t), t.candles)


def candle_validation(spark, data_dir):
    """Rows that break a rule, from the table ``quarantine``; the table ``passed`` beside it has the rest."""
    passed, failing = quality.split_valid(_t(spark, data_dir).candles)
    root = new_work_dir(spark, "candle-validation")
    write_report(root, passed=passed, quarantine=failing)
    return spark.read.schema(failing.schema).parquet(f"{root}/quarantine")


def duplicate_key_report(spark, data_dir):
    return quality.duplicate_keys(_t(spark, data_dir).candles)


def misfiled_rows(spark, data_dir):
    return quality.misfiled_rows(_t(spark, data_dir).candles)


def day_filter(spark, data_dir):
    return quality.day_filter(_t(spark, data_dir).candles)


def day_bounds(spark, data_dir):
    return quality.day_bounds(_t(spark, data_dir).candles)


def scan_day_range(spark, data_dir):
    return quality.scan_day_range(_t(spark, data_dir).candles, SCAN_FIRST, SCAN_LAST)


def series_catalog(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.series_catalog(_clean_series(t.candles), t.candles)


def missing_bars(spark, data_dir):
    return quality.missing_bars(_clean_series(_t(spark, data_dir).candles), AS_OF_MS)


def resample_bars(spark, data_dir):
    return reconcile.resample_hourly(_clean_series(_t(spark, data_dir).candles))


def interval_consistency(spark, data_dir):
    return reconcile.interval_consistency(_clean_series(_t(spark, data_dir).candles))


def approx_daily_bar_counts(spark, data_dir):
    return quality.approx_daily_bar_counts(_t(spark, data_dir).candles)


def approx_close_quantiles(spark, data_dir):
    clean = _clean_series(_t(spark, data_dir).candles)
    return quality.approx_quantiles(clean, ["symbol", "bar_interval"], "close", [0.01, 0.5, 0.99],
                                    ["q01", "q50", "q99"])


# ----------------------------------------------------------------------------
# Stream frames


def _stream_candles(t: Tables, keep=None) -> DataFrame:
    return fr.closed_candles(t.kline_frames, keep=keep)


def closed_candles(spark, data_dir):
    return fr.closed_frames(_t(spark, data_dir).kline_frames)


def decode_frames(spark, data_dir):
    return fr.decode_frames(_t(spark, data_dir).kline_frames)


def frame_quarantine(spark, data_dir):
    """Bad frames with their reasons, from the table ``quarantine``; ``counts`` beside it sums them up."""
    problems = fr.frame_problems(_t(spark, data_dir).kline_frames)
    root = new_work_dir(spark, "frame-quarantine")
    write_report(root, quarantine=problems)
    stored = spark.read.schema(problems.schema).parquet(f"{root}/quarantine")
    write_report(root, counts=fr.problem_counts(stored))
    return stored


def dedupe_keep_last(spark, data_dir):
    return _dedupe_keep_last(_stream_candles(_t(spark, data_dir)))


def union_days(spark, data_dir):
    t = _t(spark, data_dir)
    return reconcile.union_days(t.candles, _stream_candles(t))


def latest_bar(spark, data_dir):
    t = _t(spark, data_dir)
    return reconcile.latest_bar(t.candles, _stream_candles(t))


def source_conflicts(spark, data_dir):
    t = _t(spark, data_dir)
    return reconcile.source_conflicts(_clean_series(t.candles), _dedupe_keep_last(_stream_candles(t)))


def _lateness(t: Tables) -> DataFrame:
    rows = _stream_candles(t, keep=["received_at"])
    return rows.withColumn("lateness_ms", fr.lateness_ms(F.col("received_at"), F.col("close_time")))


def frame_lateness(spark, data_dir):
    rows = _lateness(_t(spark, data_dir))
    known = F.col("close_time").isNotNull()
    return rows.groupBy("symbol", "bar_interval", "day").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count_distinct(F.when(known, F.col("open_time"))).alias("n_keys"),
        F.max("lateness_ms").alias("max_lateness_ms"),
        F.count(F.when(F.col("lateness_ms") > fr.LATE_MS, True)).alias("n_late_1d"),
    ).select("symbol", "bar_interval", "day", "n_frames", "n_keys",
             (F.col("n_frames") - F.col("n_keys")).alias("n_repeats"), "max_lateness_ms", "n_late_1d")


def approx_lateness_quantiles(spark, data_dir):
    rows = _lateness(_t(spark, data_dir)).where(F.col("close_time").isNotNull())
    return quality.approx_quantiles(rows, ["symbol", "bar_interval"], "lateness_ms", [0.5, 0.95, 0.99],
                                    ["p50", "p95", "p99"], count_name="n_frames")


# ----------------------------------------------------------------------------
# History pages


def decode_pages(spark, data_dir):
    return pg.decode_pages(_t(spark, data_dir).history_pages)


def page_dedupe(spark, data_dir):
    return pg.page_dedupe(_t(spark, data_dir).history_pages)


def failed_fetch_days(spark, data_dir):
    return pg.failed_fetch_days(_t(spark, data_dir).history_pages)


# ----------------------------------------------------------------------------
# Watchlist, files and work finding


def interval_step(spark, data_dir):
    return interval_steps(_t(spark, data_dir).watchlist)


def watchlist_validation(spark, data_dir):
    return validate_watchlist(_t(spark, data_dir).watchlist)


def day_calendar(spark, data_dir):
    return _calendar(_t(spark, data_dir))


def partition_names(spark, data_dir):
    return fl.partition_names(_t(spark, data_dir).stored_files)


def partition_inventory(spark, data_dir):
    t = _t(spark, data_dir)
    return fl.partition_inventory(t.stored_files, t.candles)


def missing_raw_days(spark, data_dir):
    t = _t(spark, data_dir)
    return tg.missing_raw_days(_calendar(t), t.stored_files)


def undersized_raw_days(spark, data_dir):
    t = _t(spark, data_dir)
    return tg.undersized_raw_days(_calendar(t), t.stored_files)


def missing_feature_days(spark, data_dir):
    return tg.missing_feature_days(_t(spark, data_dir).stored_files)


def stale_feature_days(spark, data_dir):
    return tg.stale_feature_days(_t(spark, data_dir).stored_files)


def pending_summary(spark, data_dir):
    t = _t(spark, data_dir)
    return tg.pending_summary(_calendar(t), t.stored_files)


def fetch_plan(spark, data_dir):
    t = _t(spark, data_dir)
    return tg.fetch_plan(_calendar(t), t.stored_files)


def lookback_expand(spark, data_dir):
    t = _t(spark, data_dir)
    return tg.lookback_reads(tg.feature_targets(t.stored_files), t.candles)


def job_quality_report(spark, data_dir):
    """The report per day, from the table ``days``. Beside it, ``alerts`` has the days without rows or
    with too few, and ``pending`` counts the days to fetch or rebuild per series and reason."""
    t = _t(spark, data_dir)
    calendar = _calendar(t)
    per_day = quality.calendar_completeness(calendar, t.candles)
    sizes = tg.partition_sizes(t.stored_files)
    raw = sizes.where(F.col("layer") == "raw").select(
        *tg.DAY_KEYS, F.col("size_bytes").alias("raw_bytes"), F.col("formats").alias("__raw_formats"))
    feats = sizes.where(F.col("layer") == "features").select(*tg.DAY_KEYS, F.col("size_bytes").alias("feature_bytes"))
    joined = per_day.join(raw, tg.DAY_KEYS, "left").join(feats, tg.DAY_KEYS, "left")
    raw_parquet = F.coalesce(F.array_contains(F.split("__raw_formats", ","), "parquet"), F.lit(False))
    action = (
        F.when(F.col("raw_bytes").isNull() | (F.col("raw_bytes") < tg.UNDERSIZED_BYTES), "fetch")
        .when(raw_parquet & (F.col("feature_bytes").isNull()
                             | (F.col("feature_bytes") < F.col("raw_bytes") * tg.STALE_FRACTION)), "features")
        .otherwise("none")
    )
    report = joined.select(*tg.DAY_KEYS, "n_rows", "expected", "ratio", "raw_bytes", "feature_bytes", "status",
                           action.alias("action"))
    root = new_work_dir(spark, "quality-report")
    write_report(root, days=report, pending=tg.pending_summary(calendar, t.stored_files))
    stored = spark.read.schema(report.schema).parquet(f"{root}/days")
    write_report(root, alerts=stored.where("status <> 'ok'"))
    return stored


# ----------------------------------------------------------------------------
# Jobs


def _target_rows(candles: DataFrame, targets: DataFrame) -> DataFrame:
    """Features of the targets, from the candles of their days and warm-up only."""
    targets = stored_copy(targets, "feature-targets")
    return fj.target_features(_clean_series(tg.warm_up_rows(candles, targets)), targets)


def _catchup_rows(t: Tables) -> DataFrame:
    return _target_rows(t.candles, tg.feature_targets(t.stored_files))


def _refresh_rows(t: Tables) -> DataFrame:
    """Yesterday's feature rows. Series without rows on that day are written to the table ``empty_series``."""
    targets, empty = fj.refresh_targets(_series_days(t.candles), AS_OF)
    write_report(new_work_dir(t.spark, "feature-refresh-report"), empty_series=empty)
    return _target_rows(t.candles, targets)


def _series_days(candles: DataFrame) -> DataFrame:
    """(series, day) of all stored rows, by the day of their open_time."""
    return candles.select(normal_symbol(F.col("symbol")).alias("symbol"), "bar_interval",
                          utc_day(F.col("open_time")).alias("day")).distinct()


def _write_and_read(spark, rows: DataFrame, label: str) -> DataFrame:
    root = new_work_dir(spark, label)
    fj.write_features(rows, root)
    return read_days(spark, root, rows.schema).select(*rows.columns)


def job_feature_catchup(spark, data_dir):
    return _write_and_read(spark, _catchup_rows(_t(spark, data_dir)), "feature-catchup")


def job_feature_refresh(spark, data_dir):
    return _write_and_read(spark, _refresh_rows(_t(spark, data_dir)), "feature-refresh")


def job_feature_rebuild(spark, data_dir):
    t = _t(spark, data_dir)
    rows = _target_rows(t.candles, fj.rebuild_targets(_series_days(t.candles), REBUILD_FIRST, REBUILD_LAST))
    return _write_and_read(spark, rows, "feature-rebuild")


def sink_features(spark, data_dir):
    """Write the catch-up rows, then the refresh rows, to one feature table; read it back."""
    t = _t(spark, data_dir)
    root = new_work_dir(spark, "feature-table")
    first = _catchup_rows(t)
    fj.write_features(first, root)
    fj.write_features(_refresh_rows(t), root)
    return read_days(spark, root, first.schema).select(*first.columns)


def _raw_roots(spark) -> dict[str, str]:
    return {"parquet": new_work_dir(spark, "raw-parquet"), "csv": new_work_dir(spark, "raw-csv")}


def _backfill(spark, data_dir, plan: DataFrame | None = None, roots: dict[str, str] | None = None) -> bf.BackfillResult:
    t = _t(spark, data_dir)
    plan = plan if plan is not None else tg.fetch_plan(_calendar(t), t.stored_files)
    return bf.run_backfill(spark, plan, t.history_pages, AS_OF, roots or _raw_roots(spark),
                           new_work_dir(spark, "backfill-report"))


def job_backfill(spark, data_dir):
    return _backfill(spark, data_dir).written


def history_scan(spark, data_dir):
    t = _t(spark, data_dir)
    plan = tg.fetch_plan(_calendar(t), t.stored_files)
    return bf.replay_scan(plan, t.history_pages)


def backfill_restart(spark, data_dir):
    """Two backfills into the same tables: the days that each run fetched, and the rows it wrote.

    The second one lists the stored files anew, so it leaves the days alone that the first one
    finished. It asks again for those that failed, were empty or are incomplete.
    """
    t = _t(spark, data_dir)
    calendar, roots = _calendar(t), _raw_roots(spark)
    plan = tg.fetch_plan(calendar, t.stored_files).checkpoint()
    runs = [_fetched(plan, _backfill(spark, data_dir, plan, roots), 1)]
    written = fl.stored_partitions(*(fl.table_files(spark, root, "raw") for root in roots.values()))
    kept = fl.stored_partitions(t.stored_files).join(written, [*tg.DAY_KEYS, "layer", "ext"], "left_anti")
    again = tg.fetch_plan(calendar, fl.stored_partitions(kept, written),
                          finished=bf.finished_days(spark, roots)).checkpoint()
    runs.append(_fetched(again, _backfill(spark, data_dir, again, roots), 2))
    return runs[0].unionByName(runs[1])


def _fetched(plan: DataFrame, result: bf.BackfillResult, run: int) -> DataFrame:
    counts = result.written.groupBy(*tg.DAY_KEYS).agg(F.count(F.lit(1)).alias("n_rows"))
    return plan.select(*tg.DAY_KEYS, "reason").join(counts, tg.DAY_KEYS, "left").select(
        F.lit(run).alias("run"), *tg.DAY_KEYS, "reason", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def _cycle_tables(t: Tables) -> tuple[VersionedDayStore, VersionedDayStore]:
    """Raw and feature table in a new folder, over the stored ones, which stay as they are."""
    features = _clean_series(t.feature_rows, FEATURE_TABLE_COLUMNS[1:12] + FEATURE_COLUMNS)
    return (VersionedDayStore(t.spark, new_work_dir(t.spark, "raw-table"), CANDLE_SCHEMA, _clean_series(t.candles)),
            VersionedDayStore(t.spark, new_work_dir(t.spark, "feature-table"), FEATURE_TABLE_SCHEMA, features))


def job_table_cycle(spark, data_dir):
    """Two daily cycles over one pair of tables: what the first did, and the days that it left unfinished.

    ``again`` marks the days that the second run fetches; it finds them in the tables that the first
    one left. Both runs write their failed, empty and incomplete days to a report.
    """
    t = _t(spark, data_dir)
    raw, features = _cycle_tables(t)
    first, second = (run_table_cycle(_calendar(t), raw, features, t.history_pages, AS_OF,
                                     new_work_dir(spark, f"table-cycle-report-{run}")) for run in (1, 2))
    again = second.fetched.withColumn("__again", F.lit(True))
    return first.days.join(again, tg.DAY_KEYS, "left").select(
        *first.days.columns, F.coalesce("__again", F.lit(False)).alias("again"))


def feature_drift(spark, data_dir):
    """Days whose stored features differ from what the raw table gives now, with the fields that do."""
    t = _t(spark, data_dir)
    stored = with_series_key(t.feature_rows)
    return drift.feature_drift(stored, _target_rows(t.candles, stored.select(*tg.DAY_KEYS).distinct()))


def job_multi_interval_features(spark, data_dir):
    """Hourly average, momentum and ADX beside every finer bar, as they were known when it opened."""
    return across.with_hourly_features(
        _clean_series(_t(spark, data_dir).candles), [MA(20, "exponential"), Momentum(20), DMI(keep=("ADX",))])


def job_market_beta(spark, data_dir):
    """How strongly the hourly returns of each series follow the mean of all series."""
    return across.market_beta(across.hourly_returns(_clean_series(_t(spark, data_dir).candles)))


def job_daily_cycle(spark, data_dir):
    """Backfill at 00:00, then feature catch-up and refresh at 00:05; one row per written day and step.

    The feature steps see the raw table as the backfill left it: backfilled
    days replace their stored rows, and newly written Parquet days become
    catch-up targets since they have no feature partition yet.
    """
    t = _t(spark, data_dir)
    plan = tg.fetch_plan(_calendar(t), t.stored_files).checkpoint()
    written = _backfill(spark, data_dir, plan).written
    replaced = written.select(*tg.DAY_KEYS).distinct()
    new_parquet = replaced.join(plan.where(F.col("file_type") == "parquet"), tg.DAY_KEYS, "left_semi")
    targets = tg.feature_targets(t.stored_files).unionByName(new_parquet).distinct().checkpoint()
    days = _series_days(t.candles).unionByName(replaced).distinct()
    refresh_targets = fj.refresh_targets(days, AS_OF)[0].checkpoint()
    # Only what the features of these days read. It feeds both steps, so it is kept in the shared
    # folder, which also cuts the lineage back to the backfill.
    wanted = targets.unionByName(refresh_targets)
    clean = _clean_series(tg.warm_up_rows(t.candles, wanted)).join(replaced, tg.DAY_KEYS, "left_anti") \
        .select(*written.columns).unionByName(_clean_series(tg.warm_up_rows(written, wanted))).checkpoint()
    catch = fj.target_features(clean, targets).checkpoint()
    refresh = fj.target_features(clean, refresh_targets).checkpoint()
    feature_root = new_work_dir(spark, "daily-features")
    fj.write_features(catch, feature_root)
    fj.write_features(refresh, feature_root)

    def days(df, step):
        return df.groupBy(*tg.DAY_KEYS).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("step", F.lit(step))

    return days(written, "backfill").unionByName(days(catch, "feature_catchup")).unionByName(
        days(refresh, "feature_refresh"))




# ----------------------------------------------------------------------------
# Streams. Each plan streams the landed frames table to the end (trigger
# availableNow) and returns the final state.


def _stream_upsert(spark, data_dir, with_features: bool = False):
    from candela.streaming.ingest import frame_stream
    from candela.streaming.upsert import DayUpsert, start_upsert, stored_base

    t = _t(spark, data_dir)
    work = new_work_dir(spark, "stream-upsert")
    raw_root, touched_root = f"{work}/raw", f"{work}/touched"
    feature_root = f"{work}/features" if with_features else None
    handler = DayUpsert(spark, raw_root, touched_root, stored_base(t.candles), feature_root)
    frames = frame_stream(spark, f"{data_dir.rstrip('/')}/kline_frames.parquet")
    start_upsert(frames, handler, f"{work}/checkpoint").awaitTermination()
    return raw_root, touched_root, feature_root


def stream_closed_candles(spark, data_dir):
    from candela.streaming.ingest import closed_candle_stream, frame_stream, read_emitted

    work = new_work_dir(spark, "stream-candles")
    frames = frame_stream(spark, f"{data_dir.rstrip('/')}/kline_frames.parquet")
    closed_candle_stream(frames, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return read_emitted(spark, f"{work}/out").select(*fr.STREAM_CANDLE_COLUMNS)


def stream_upsert(spark, data_dir):
    from candela.streaming.upsert import touched_rows

    raw_root, touched_root, _ = _stream_upsert(spark, data_dir)
    return touched_rows(spark, raw_root, touched_root).drop("ingest_seq")


def stream_gap_runs(spark, data_dir):
    """Runs of bars that the stream never delivered, as windows to request from the history API."""
    return stream_gaps(_stream_candles(_t(spark, data_dir)), AS_OF_MS)


def job_gap_repair(spark, data_dir):
    """All bars of the days that gained some from the history API, after the stream had been merged.

    ``source`` tells the bars that were filled in from those that were there. The runs that no
    response holds are written to the table ``missing`` of a report.
    """
    from candela.streaming.upsert import RAW_SCHEMA, read_touched, stored_base

    t = _t(spark, data_dir)
    raw_root, touched_root, _ = _stream_upsert(spark, data_dir)
    store = DayStore(spark, raw_root, RAW_SCHEMA, stored_base(t.candles))
    repair = repair_gaps(store, read_touched(spark, touched_root), t.history_pages, AS_OF_MS)
    write_report(new_work_dir(spark, "gap-repair-report"), missing=repair.missing)
    days = stored_copy(repair.repaired.select(*tg.DAY_KEYS).distinct(), "repaired-days")
    filled = repair.repaired.select(*KEY, F.lit("history").alias("source"))
    return store.rows_of(days).drop("ingest_seq").join(filled, KEY, "left").select(
        *CANDLE_COLUMNS, F.coalesce("source", F.lit("kept")).alias("source"))


def stream_day_completeness(spark, data_dir):
    from candela.functions.intervals import bars_per_day
    from candela.streaming.upsert import touched_rows

    raw_root, touched_root, _ = _stream_upsert(spark, data_dir)
    rows = touched_rows(spark, raw_root, touched_root)
    per_day = rows.groupBy("symbol", "bar_interval", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("ingest_seq").alias("n_stream"))
    expected = bars_per_day(F.col("bar_interval"))
    ratio = F.try_divide(F.col("n_rows").cast("double"), expected)
    return per_day.select(
        "symbol", "bar_interval", "day", "n_rows", expected.alias("expected"), ratio.alias("ratio"),
        F.when(ratio >= quality.COMPLETE_RATIO, "ok").otherwise("incomplete").alias("status"),
        "n_stream", (F.col("n_rows") - F.col("n_stream")).alias("n_stored"),
    )


def stream_late_upsert(spark, data_dir):
    from candela.streaming.upsert import touched_rows

    t = _t(spark, data_dir)
    raw_root, touched_root, _ = _stream_upsert(spark, data_dir)
    frames = _stream_candles(t, keep=["received_at"]).withColumn(
        "late", fr.lateness_ms(F.col("received_at"), F.col("close_time")) > fr.LATE_MS)
    late_keys = frames.where("late").select(*KEY).distinct()
    final = touched_rows(spark, raw_root, touched_root).join(late_keys, KEY, "left_semi")
    winners = frames.select(F.col("ingest_seq").alias("won_seq"), F.col("late").alias("winner_late"))
    return final.withColumnRenamed("ingest_seq", "won_seq").join(winners, "won_seq", "left").select(
        *KEY, "day", "open", "high", "low", "close", "volume", "num_trades", "won_seq",
        F.coalesce("winner_late", F.lit(False)).alias("winner_late"))


def stream_feature_update(spark, data_dir):
    _raw, _touched, feature_root = _stream_upsert(spark, data_dir, with_features=True)
    return read_days(spark, feature_root, FEATURE_TABLE_SCHEMA).select(*FEATURE_TABLE_COLUMNS)


# ----------------------------------------------------------------------------
# Monitoring views


def feature_freshness(spark, data_dir):
    """Per stored series: the last raw day, the last feature day, and how many days features lag.

    Both come from the file listing; ``lag_days`` is null when the series has no feature partition.
    """
    sizes = tg.partition_sizes(_t(spark, data_dir).stored_files)
    last = sizes.groupBy("symbol", "bar_interval").agg(
        F.max(F.when(F.col("layer") == "raw", F.col("day"))).alias("last_raw_day"),
        F.max(F.when(F.col("layer") == "features", F.col("day"))).alias("last_feature_day"),
    )
    return last.where(F.col("last_raw_day").isNotNull()).select(
        "symbol", "bar_interval", "last_raw_day", "last_feature_day",
        F.datediff("last_raw_day", "last_feature_day").alias("lag_days"))


def backfill_coverage(spark, data_dir):
    """Per watched series: wanted days, days with a raw file of the entry's type, complete days
    (stored rows at least 99% of a full day) and days whose history request failed."""
    t = _t(spark, data_dir)
    calendar = _calendar(t)
    stored = calendar.join(tg.missing_raw_days(calendar, t.stored_files), tg.DAY_KEYS, "left_anti")
    per_day = quality.calendar_completeness(calendar, t.candles)
    failed = pg.failed_fetch_days(t.history_pages).select(*tg.DAY_KEYS)
    flags = (calendar.select(*tg.DAY_KEYS)
             .join(stored.select(*tg.DAY_KEYS).withColumn("__stored", F.lit(1)), tg.DAY_KEYS, "left")
             .join(per_day.select(*tg.DAY_KEYS, "status"), tg.DAY_KEYS, "left")
             .join(failed.withColumn("__failed", F.lit(1)), tg.DAY_KEYS, "left"))
    return flags.groupBy("symbol", "bar_interval").agg(
        F.count(F.lit(1)).alias("days"),
        F.count("__stored").alias("stored_days"),
        F.count(F.when(F.col("status") == "ok", True)).alias("complete_days"),
        F.count("__failed").alias("failed_days"),
    )
