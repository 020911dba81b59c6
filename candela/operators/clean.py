"""Series cleaning and keep-last deduplication.

Stored candles repeat keys: exact repeats (a page stored twice) and, rarely,
two different versions of one bar. ``clean_series`` gives one row per bar
under a normalized key, choosing among versions the same way every time; it
shuffles by series and day first, as later steps do. ``keep_last`` combines rows
of a key before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.days import utc_day
from candela.schema import BAR_KEY, CANDLE_FIELDS


def normal_symbol(symbol: Column) -> Column:
    """Series symbol as stored in keys: trimmed and upper-cased."""
    return F.upper(F.trim(symbol))


def clean_series(candles: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per (symbol, bar_interval, open_time) with a normalized key.

    symbol is upper-cased and trimmed; day is the UTC date of open_time (the
    stored label is ignored). Among differing versions of a bar the greatest
    row wins, comparing the twelve fields after open_time in order, nulls
    lowest; exact repeats collapse.

    Rows are shuffled once, by (symbol, bar_interval, day), and deduplicated
    within that partitioning. A day bounds every partition group even for a
    series holding a large share of the data, and the series layout that
    numbers rows per (series, day) reuses this partitioning instead of
    shuffling again. Repeated keys are rare, so little is lost by not
    combining them before the shuffle.

    ``fields`` names the columns to keep beside the key, as of a stored feature table; by default the
    twelve candle fields.
    """
    rest = [c for c in fields or CANDLE_FIELDS if c != "open_time"]
    keyed = candles.select(
        normal_symbol(F.col("symbol")).alias("symbol"), "bar_interval",
        utc_day(F.col("open_time")).alias("day"), "open_time", F.struct(*rest).alias("v"),
    ).repartition("symbol", "bar_interval", "day")
    best = keyed.groupBy("symbol", "bar_interval", "day", "open_time").agg(F.max("v").alias("v"))
    return best.select(
        "open_time", *[F.col("v")[c].alias(c) for c in rest], "symbol", "bar_interval", "day",
    )


def keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Not ``dropDuplicates``, which keeps an arbitrary row.
    """
    others = [c for c in df.columns if c not in keys]
    ranked = (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("__row"))
    )
    return ranked.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def with_series_key(rows: DataFrame) -> DataFrame:
    """Stored rows under their normalized key, repeats and all: symbol, and ``day`` by open_time."""
    return rows.withColumns({"symbol": normal_symbol(F.col("symbol")), "day": utc_day(F.col("open_time"))})


def dedupe_keep_last(stream_candles: DataFrame) -> DataFrame:
    """Per bar key the stream row with the largest ``ingest_seq``: the latest arrival wins."""
    return keep_last(stream_candles, BAR_KEY, ["ingest_seq"])
