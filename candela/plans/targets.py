"""Which days each job has to (re)build.

The backfill compares the calendar of watched days with the raw file listing;
the feature jobs compare raw and feature partitions. All comparisons are joins
on (symbol, bar_interval, day); the listing tables hold one row per file, about
a thousandth of the rows of the data they describe.
"""

from __future__ import annotations

from calendar import timegm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.days import day_start_ms, utc_day
from candela.functions.intervals import bars_per_day, step_ms
from candela.operators.clean import normal_symbol
from candela.schema import DAY_MS
from candela.session import stored_copy

DAY_KEYS = ["symbol", "bar_interval", "day"]
UNDERSIZED_BYTES = 51_200
STALE_FRACTION = 0.5
PAGE_LIMIT = 1000
# Longest row window of the default features, and the MACD and DMI lengths.
DEFAULT_MAX_WINDOW = max(200, 26, 14)


def _valid_files(files: DataFrame) -> DataFrame:
    from candela.sources.files import valid_partition_files
    return valid_partition_files(files)


def partition_sizes(files: DataFrame) -> DataFrame:
    """Per (layer, series, day): files, summed size and sorted formats (no row counts)."""
    return _valid_files(files).groupBy("layer", *DAY_KEYS).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("size_bytes"),
        F.array_join(F.array_sort(F.collect_set("ext")), ",").alias("formats"),
    )


def missing_raw_days(calendar: DataFrame, files: DataFrame) -> DataFrame:
    """Calendar days with no raw file of the entry's file type."""
    raw = _valid_files(files).where(F.col("layer") == "raw").select(
        *DAY_KEYS, F.col("ext").alias("file_type")).distinct()
    return calendar.join(raw, [*DAY_KEYS, "file_type"], "left_anti").select(*DAY_KEYS)


def undersized_raw_days(calendar: DataFrame, files: DataFrame) -> DataFrame:
    """Calendar days whose raw files of the entry's type total under 51,200 bytes."""
    sizes = _valid_files(files).where(F.col("layer") == "raw").groupBy(
        *DAY_KEYS, F.col("ext").alias("file_type")).agg(F.sum("size_bytes").alias("size_bytes"))
    return calendar.join(sizes, [*DAY_KEYS, "file_type"]).where(
        F.col("size_bytes") < UNDERSIZED_BYTES).select(*DAY_KEYS, "size_bytes")


def raw_and_feature_sizes(files: DataFrame) -> DataFrame:
    """Per (series, day) with a raw file: raw bytes, whether one is Parquet, and feature bytes.

    One aggregation over the listing; ``feature_bytes`` is null without a
    feature partition.
    """
    valid = _valid_files(files)
    raw = F.col("layer") == "raw"
    return valid.groupBy(*DAY_KEYS).agg(
        F.sum(F.when(raw, F.col("size_bytes"))).alias("raw_bytes"),
        F.max(raw & (F.col("ext") == "parquet")).alias("raw_parquet"),
        F.sum(F.when(F.col("layer") == "features", F.col("size_bytes"))).alias("feature_bytes"),
        F.count(F.when(F.col("layer") == "features", True)).alias("feature_files"),
    ).where(F.col("raw_bytes").isNotNull())


def missing_feature_days(files: DataFrame) -> DataFrame:
    """Raw days stored as Parquet that have no feature partition."""
    sizes = raw_and_feature_sizes(files)
    return sizes.where(F.col("raw_parquet") & (F.col("feature_files") == 0)).select(*DAY_KEYS, "raw_bytes")


def stale_feature_days(files: DataFrame) -> DataFrame:
    """Raw Parquet days whose feature partition is under half the raw size, strictly."""
    sizes = raw_and_feature_sizes(files)
    return sizes.where(
        F.col("raw_parquet") & (F.col("feature_files") > 0)
        & (F.col("feature_bytes") < F.col("raw_bytes") * STALE_FRACTION)
    ).select(*DAY_KEYS, "raw_bytes", "feature_bytes")


def feature_targets(files: DataFrame) -> DataFrame:
    """(series, day) pairs whose features are missing or stale."""
    sizes = raw_and_feature_sizes(files)
    stale_or_missing = (F.col("feature_files") == 0) | (F.col("feature_bytes") < F.col("raw_bytes") * STALE_FRACTION)
    return sizes.where(F.col("raw_parquet") & stale_or_missing).select(*DAY_KEYS)


def pending_summary(calendar: DataFrame, files: DataFrame) -> DataFrame:
    """Per series and reason: days still to fetch or rebuild, first and last."""
    parts = [
        missing_raw_days(calendar, files).withColumn("reason", F.lit("missing_raw")),
        undersized_raw_days(calendar, files).select(*DAY_KEYS).withColumn("reason", F.lit("undersized_raw")),
        missing_feature_days(files).select(*DAY_KEYS).withColumn("reason", F.lit("missing_feature")),
        stale_feature_days(files).select(*DAY_KEYS).withColumn("reason", F.lit("stale_feature")),
    ]
    allparts = parts[0]
    for p in parts[1:]:
        allparts = allparts.unionByName(p)
    return allparts.groupBy("symbol", "bar_interval", "reason").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def fetch_plan(calendar: DataFrame, files: DataFrame, page_limit: int = PAGE_LIMIT,
               finished: DataFrame | None = None) -> DataFrame:
    """One request window per target day, with the reason it is fetched.

    ``finished`` lists days known to hold all their bars. They are left alone however small their
    files are, as those of long intervals always are.
    """
    missing = missing_raw_days(calendar, files).withColumn("reason", F.lit("missing"))
    small = undersized_raw_days(calendar, files).select(*DAY_KEYS).withColumn("reason", F.lit("undersized"))
    if finished is not None:
        small = small.join(finished, DAY_KEYS, "left_anti")
    targets = missing.unionByName(small).join(calendar, DAY_KEYS)
    start = day_start_ms(F.col("day"))
    return targets.select(
        *DAY_KEYS, "reason", start.alias("start_ms"), (start + F.lit(DAY_MS - 1)).alias("end_ms"),
        F.lit(page_limit).cast("int").alias("page_limit"),
        bars_per_day(F.col("bar_interval")).alias("expected"), "file_type",
    )


def lookback_days(bar_interval: Column, max_window: int = DEFAULT_MAX_WINDOW) -> Column:
    """Days of warm-up before a target day: those that ``max_window`` bars take, and one more."""
    step = step_ms(bar_interval)
    days = F.when(step >= DAY_MS, F.ceil(F.lit(max_window) * step / F.lit(DAY_MS))).otherwise(
        F.floor(F.try_divide(F.lit(max_window), bars_per_day(bar_interval))))
    return (days + 1).cast("int")


def warm_up_filter(targets: DataFrame, max_window: int = DEFAULT_MAX_WINDOW) -> Column:
    """Candle rows that the features of ``targets`` can read, as ranges of ``open_time``.

    One range for each interval, from its first target day's warm-up to the end of its last target
    day. The ranges are literals, so they reach the scan.
    """
    ranges = targets.groupBy("bar_interval").agg(
        F.min(F.date_sub("day", lookback_days(F.col("bar_interval"), max_window))).alias("first"),
        F.max("day").alias("last")).where("first is not null").collect()
    wanted = F.lit(False)
    for interval, first, last in ranges:
        start, end = (timegm(day.timetuple()) * 1000 for day in (first, last))
        wanted |= ((F.col("bar_interval") == interval) & (F.col("open_time") >= start)
                   & (F.col("open_time") < end + DAY_MS))
    return wanted


def expand_lookback(targets: DataFrame, max_window: int = DEFAULT_MAX_WINDOW) -> DataFrame:
    """Targets (series, ``target_day``) with one row per day ``read_day`` their warm-up reads."""
    n = lookback_days(F.col("bar_interval"), max_window)
    return targets.select(
        "symbol", "bar_interval", "target_day", n.alias("lookback_days"),
    ).where(F.col("lookback_days").isNotNull()).select(
        "symbol", "bar_interval", "target_day", "lookback_days",
        F.explode(F.sequence(F.date_sub("target_day", F.col("lookback_days")), F.col("target_day"))).alias("read_day"),
    )


def read_days_of(targets: DataFrame, max_window: int = DEFAULT_MAX_WINDOW) -> DataFrame:
    """The distinct (series, ``day``) that the features of ``targets`` read: target days and warm-up."""
    reads = expand_lookback(targets.select("symbol", "bar_interval", F.col("day").alias("target_day")), max_window)
    return reads.select("symbol", "bar_interval", F.col("read_day").alias("day")).distinct()


def warm_up_rows(candles: DataFrame, targets: DataFrame, max_window: int = DEFAULT_MAX_WINDOW) -> DataFrame:
    """Stored candles, as they are, of the days that the features of ``targets`` read.

    The range of those days filters the scan. The days themselves are joined before anything is
    shuffled, as long as their table is small enough to broadcast; Spark knows its size.
    """
    reads = stored_copy(read_days_of(targets, max_window), "feature-reads").select(
        F.col("symbol").alias("__symbol"), F.col("bar_interval").alias("__interval"), F.col("day").alias("__day"))
    wanted = candles.where(warm_up_filter(targets, max_window))
    return wanted.join(
        reads, (normal_symbol(F.col("symbol")) == F.col("__symbol")) & (F.col("bar_interval") == F.col("__interval"))
        & (utc_day(F.col("open_time")) == F.col("__day")), "left_semi")


def lookback_reads(targets: DataFrame, candles: DataFrame) -> DataFrame:
    """The earlier days each target's warm-up reads that have stored rows, with row counts."""
    reads = expand_lookback(targets.withColumnRenamed("day", "target_day"))
    counts = candles.groupBy(
        normal_symbol(F.col("symbol")).alias("symbol"), "bar_interval",
        utc_day(F.col("open_time")).alias("read_day"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    return reads.join(counts, ["symbol", "bar_interval", "read_day"]).select(
        "symbol", "bar_interval", "target_day", "read_day", "lookback_days", "n_rows")
