"""Data-quality checks on stored candles.

All checks are aggregations keyed by series and day (or by bar), so they
combine map-side before the shuffle, and a day is the largest group a window
ever sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.days import day_end_ms, day_start_ms, month_start, utc_day
from candela.functions.intervals import bars_per_day, interval_accepted, step_ms
from candela.operators.clean import normal_symbol
from candela.operators.series import Layout, explode_blocks, number_rows
from candela.schema import CANDLE_COLUMNS, CANDLE_FIELDS, DAY_MS, SERIES_KEYS

COMPLETE_RATIO = 0.99


def _status(ratio: Column) -> Column:
    return F.when(ratio >= COMPLETE_RATIO, "ok").otherwise("incomplete")


def daily_completeness(candles: DataFrame) -> DataFrame:
    """Rows per (series, UTC day of open_time) against the bars a full day has.

    Repeats are counted, so ``ratio`` can exceed 1. ``expected`` is
    ``86,400 // step seconds``; the ratio is null when it is 0 or unknown.
    """
    counts = candles.groupBy(
        normal_symbol(F.col("symbol")).alias("symbol"), "bar_interval",
        utc_day(F.col("open_time")).alias("day"),
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    expected = bars_per_day(F.col("bar_interval"))
    ratio = F.try_divide(F.col("n_rows").cast("double"), expected)
    return counts.select(
        "symbol", "bar_interval", "day", "n_rows", expected.alias("expected"),
        ratio.alias("ratio"), _status(ratio).alias("status"),
    )


def calendar_completeness(calendar: DataFrame, candles: DataFrame) -> DataFrame:
    """Each calendar day with its completeness; days without rows are ``empty``."""
    daily = daily_completeness(candles).select("symbol", "bar_interval", "day", "n_rows", "ratio")
    joined = calendar.select("symbol", "bar_interval", "day").join(
        daily, ["symbol", "bar_interval", "day"], "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    ratio = F.when(n_rows == 0, F.lit(0.0)).otherwise(F.col("ratio"))
    status = F.when(n_rows == 0, "empty").otherwise(_status(F.col("ratio")))
    return joined.select(
        "symbol", "bar_interval", "day", n_rows.alias("n_rows"),
        bars_per_day(F.col("bar_interval")).alias("expected"), ratio.alias("ratio"),
        status.alias("status"),
    )


def completeness_alerts(calendar: DataFrame, candles: DataFrame) -> DataFrame:
    """Watched days that are ``incomplete`` or ``empty``. Data is never removed."""
    return calendar_completeness(calendar, candles).where(F.col("status") != "ok")


def completeness_rollup(calendar: DataFrame, candles: DataFrame) -> DataFrame:
    """Per series and month: calendar days, days present, complete days, mean ratio."""
    per_day = calendar_completeness(calendar, candles)
    return per_day.groupBy("symbol", "bar_interval", month_start(F.col("day")).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("n_rows") > 0, True)).alias("present"),
        F.count(F.when(F.col("status") == "ok", True)).alias("ok_days"),
        F.avg(F.coalesce(F.col("ratio"), F.lit(0.0))).alias("mean_ratio"),
    )


# Rule codes of candle validation, in reporting order.
RULES = ["null_price", "high_low", "negative", "taker", "close_time", "bad_interval"]


def _fails(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def candle_rule_failures(candles: DataFrame) -> Column:
    """Comma-joined codes of the bar rules a row breaks; empty when it passes."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    checks = {
        "null_price": o.isNull() | h.isNull() | lo.isNull() | c.isNull(),
        "high_low": _fails(h < lo) | _fails(h < o) | _fails(h < c) | _fails(lo > o) | _fails(lo > c),
        "negative": F.greatest(*[_fails(F.col(x) < 0) for x in
                                 ("volume", "quote_volume", "num_trades", "taker_buy_base",
                                  "taker_buy_quote")]),
        "taker": _fails(F.col("taker_buy_base") > F.col("volume")),
        "close_time": _fails(F.col("close_time") != F.col("open_time") + step_ms(F.col("bar_interval")) - 1),
        "bad_interval": ~interval_accepted(F.col("bar_interval")),
    }
    return F.concat_ws(",", *[F.when(checks[r], F.lit(r)) for r in RULES])


def split_valid(candles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(passing rows, quarantined rows with reasons)``."""
    tagged = candles.withColumn("reasons", candle_rule_failures(candles))
    return (tagged.where(F.col("reasons") == "").drop("reasons"),
            tagged.where(F.col("reasons") != ""))


def duplicate_keys(candles: DataFrame) -> DataFrame:
    """Bar keys stored more than once: rows, distinct versions and the day labels."""
    return (
        candles.groupBy(normal_symbol(F.col("symbol")).alias("symbol"), "bar_interval", "open_time")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*CANDLE_FIELDS)).alias("n_versions"),
            F.array_join(F.array_sort(F.collect_set(F.date_format("day", "yyyy-MM-dd"))), ",").alias("days"),
        )
        .where(F.col("n_rows") > 1)
        .select("symbol", "bar_interval", "open_time", "n_rows", "n_versions",
                (F.col("n_versions") > 1).alias("conflicting"), "days")
    )


def misfiled_rows(candles: DataFrame) -> DataFrame:
    """Rows whose stored day label is not the UTC date of their open_time."""
    true_day = utc_day(F.col("open_time"))
    return candles.where(F.col("day") != true_day).select(*CANDLE_COLUMNS, true_day.alias("true_day"))


def day_filter(candles: DataFrame) -> DataFrame:
    """Rows whose open_time lies in their own day label: start <= open_time < next midnight."""
    return candles.where(
        (F.col("open_time") >= day_start_ms(F.col("day"))) & (F.col("open_time") < day_end_ms(F.col("day")))
    )


def day_bounds(candles: DataFrame) -> DataFrame:
    """Per stored day label: year, UTC bounds in ms, neighbouring days and rows."""
    counts = candles.groupBy("day").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "day", F.year("day").alias("year"), day_start_ms(F.col("day")).alias("start_ms"),
        day_end_ms(F.col("day")).alias("end_ms"), F.date_sub("day", 1).alias("prev_day"),
        F.date_add("day", 1).alias("next_day"), "n_rows",
    )


def scan_day_range(candles: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows whose stored day label lies in ``first..last``; the filter reaches the scan."""
    return candles.where(F.col("day").between(F.lit(first), F.lit(last)))


def series_catalog(clean: DataFrame, candles: DataFrame) -> DataFrame:
    """Per series: time range, bars, days present and missing inside the range, spellings."""
    stats = clean.groupBy(*SERIES_KEYS).agg(
        F.min("open_time").alias("first_open_time"), F.max("open_time").alias("last_open_time"),
        F.count(F.lit(1)).alias("n_bars"), F.count_distinct("day").alias("n_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )
    spellings = candles.select(
        normal_symbol(F.col("symbol")).alias("__key"), "bar_interval", F.col("symbol").alias("__raw")
    ).groupBy(F.col("__key").alias("symbol"), "bar_interval").agg(
        F.array_join(F.array_sort(F.collect_set("__raw")), ",").alias("spellings"))
    return stats.join(spellings, SERIES_KEYS, "left").select(
        *SERIES_KEYS, "first_open_time", "last_open_time", "n_bars", "n_days", "first_day", "last_day",
        (F.datediff("last_day", "first_day") + 1 - F.col("n_days")).cast("bigint").alias("missing_days"),
        "spellings",
    )


def ordered_bars(clean: DataFrame, block_rows: int | None = None) -> DataFrame:
    """Per series: 1-based bar number, previous open time and bars skipped before each bar."""
    layout = Layout.whole_series(block_rows=block_rows) if block_rows else Layout.whole_series()
    numbered = number_rows(clean.select(*SERIES_KEYS, "day", "open_time"))
    blocks = explode_blocks(numbered, layout.block_rows, 1)
    prev = F.lag("open_time", 1).over(layout.window())
    gap = (F.col("open_time") - F.col("prev_open_time")) / step_ms(F.col("bar_interval")) - 1
    return (
        blocks.withColumn("prev_open_time", prev)
        .where(~F.col("is_halo"))
        .select(*SERIES_KEYS, "open_time", F.col("rn").alias("bar_no"), "prev_open_time",
                F.floor(gap).cast("bigint").alias("gap_bars"))
    )


def missing_bars(clean: DataFrame, as_of_ms: int) -> DataFrame:
    """Runs of missing bar times inside each day that has data, up to ``as_of_ms``.

    The grid of a day is ``day start + k * step`` for the times inside the day
    whose bar has closed by ``as_of_ms``. Runs are found from consecutive
    present grid points in one window pass over each (series, day), so the
    grid itself is never materialized and the series is read once.
    """
    step = step_ms(F.col("bar_interval"))
    start = day_start_ms(F.col("day"))
    base = clean.select(*SERIES_KEYS, "day", "open_time").withColumn("__step", step).where(
        F.col("__step").isNotNull()).withColumn("__start", start)
    last_in_day = F.floor((F.lit(DAY_MS) - 1) / F.col("__step"))
    last_closed = F.floor((F.lit(as_of_ms) - F.col("__start")) / F.col("__step")) - 1
    offset = F.col("open_time") - F.col("__start")
    k = F.when((offset >= 0) & (offset % F.col("__step") == 0), (offset / F.col("__step")).cast("bigint"))
    rows = base.withColumn("__kmax", F.least(last_in_day, last_closed).cast("bigint")).withColumn(
        "k", F.when(k <= F.col("__kmax"), k))
    day = Window.partitionBy(*SERIES_KEYS, "day")
    ordered = day.orderBy(F.col("k").asc_nulls_first())
    rows = (
        # Times off the grid sort first as nulls, so a neighbour is a grid point wherever one is left.
        rows.withColumn("__prev", F.lag("k").over(ordered))
        .withColumn("__next", F.lead("k").over(ordered))
        .withColumn("__n_grid", F.count("k").over(day))
        .withColumn("__first", F.row_number().over(ordered) == 1)
    )

    def run(a, b):
        return F.struct(a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))

    kk, prev, nxt, kmax = F.col("k"), F.col("__prev"), F.col("__next"), F.col("__kmax")
    runs = F.array(
        F.when(kk.isNotNull() & prev.isNull() & (kk > 0), run(F.lit(0), kk - 1)),
        F.when(kk.isNotNull() & prev.isNotNull() & (kk - prev > 1), run(prev + 1, kk - 1)),
        F.when(kk.isNotNull() & nxt.isNull() & (kk < kmax), run(kk + 1, kmax)),
        F.when(F.col("__first") & (F.col("__n_grid") == 0) & (kmax >= 0), run(F.lit(0), kmax)),
    )
    exploded = rows.select(
        *SERIES_KEYS, "day", "__start", "__step", F.explode(F.filter(runs, lambda r: r.isNotNull())).alias("r"))
    return exploded.select(
        *SERIES_KEYS, "day",
        (F.col("__start") + F.col("r.a") * F.col("__step")).alias("gap_start"),
        (F.col("__start") + F.col("r.b") * F.col("__step")).alias("gap_end"),
        (F.col("r.b") - F.col("r.a") + 1).alias("n_missing"),
    )


def approx_daily_bar_counts(candles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct bar times per series and UTC day (HyperLogLog++)."""
    counts = candles.groupBy(
        normal_symbol(F.col("symbol")).alias("symbol"), "bar_interval",
        utc_day(F.col("open_time")).alias("day"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("open_time", rsd).alias("est_bars"),
    )
    return counts.withColumn(
        "est_ratio", F.try_divide(F.col("est_bars").cast("double"), bars_per_day(F.col("bar_interval"))))


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str],
                     count_name: str = "n", accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate percentiles (values taken from the data) per group."""
    q = F.percentile_approx(value, probs, accuracy)
    agg = df.groupBy(*keys).agg(F.count(value).alias(count_name), q.alias("__q"))
    return agg.select(*keys, count_name, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
