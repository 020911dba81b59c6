"""Resampling and reconciliation between intervals and between sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.days import utc_day
from candela.functions.intervals import interval_step_sec
from candela.operators.clean import normal_symbol
from candela.schema import BAR_KEY, CANDLE_COLUMNS, CANDLE_FIELDS, SERIES_KEYS

HOUR_MS = 3_600_000
# Decimal used for order-independent sums of doubles.
EXACT_SUM = "decimal(38,12)"
COMPARED = ["open", "high", "low", "close", "volume", "num_trades"]


def _exact_sum(col: str) -> Column:
    return F.sum(F.col(col).cast(EXACT_SUM)).cast("double")


def resample_hourly(clean: DataFrame) -> DataFrame:
    """Hourly candles from every series whose step is below one hour.

    open is the earliest row's open and close the latest row's close; high and
    low are the extremes; volumes and trades are summed (as decimals, so the
    result does not depend on row order). ``complete`` tells whether all
    ``3,600 / step`` bars were present.
    """
    step = interval_step_sec(F.col("bar_interval"))
    fine = clean.withColumn("__step", step).where(F.col("__step") < 3600)
    bucket = F.col("open_time") - F.col("open_time") % F.lit(HOUR_MS)
    agg = fine.groupBy(
        "symbol", F.col("bar_interval").alias("source_interval"), bucket.alias("bucket"), "__step"
    ).agg(
        F.min_by("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"),
        _exact_sum("volume").alias("volume"),
        _exact_sum("quote_volume").alias("quote_volume"),
        F.sum("num_trades").alias("num_trades"),
        _exact_sum("taker_buy_base").alias("taker_buy_base"),
        _exact_sum("taker_buy_quote").alias("taker_buy_quote"),
        F.count(F.lit(1)).alias("n_bars"),
    )
    return agg.select(
        "symbol", "source_interval", F.col("bucket").alias("open_time"), "open", "high", "low", "close",
        "volume", (F.col("bucket") + F.lit(HOUR_MS - 1)).alias("close_time"), "quote_volume",
        "num_trades", "taker_buy_base", "taker_buy_quote", F.lit(0).cast("bigint").alias("ignore"),
        F.lit("1h").alias("bar_interval"), utc_day(F.col("bucket")).alias("day"), "n_bars",
        (F.col("n_bars") * F.col("__step") == 3600).alias("complete"),
    )


def _differing(left: str, right: str) -> Column:
    parts = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in COMPARED]
    return F.concat_ws(",", *parts)


def interval_consistency(clean: DataFrame) -> DataFrame:
    """Complete resampled hours that differ from the stored hourly bar of the same symbol."""
    resampled = resample_hourly(clean).where("complete").alias("r")
    hourly = clean.where(F.col("bar_interval") == "1h").alias("s")
    joined = resampled.join(
        hourly, (F.col("r.symbol") == F.col("s.symbol")) & (F.col("r.open_time") == F.col("s.open_time")))
    fields = _differing("r", "s")
    return joined.where(fields != "").select(
        F.col("r.symbol").alias("symbol"), F.col("r.source_interval").alias("source_interval"),
        F.col("r.open_time").alias("open_time"),
        F.col("r.close").alias("resampled_close"), F.col("s.close").alias("stored_close"),
        F.col("r.volume").alias("resampled_volume"), F.col("s.volume").alias("stored_volume"),
        fields.alias("fields"),
    )


def source_conflicts(clean: DataFrame, stream_latest: DataFrame) -> DataFrame:
    """Bars present in both stored and stream data whose values differ."""
    joined = clean.alias("s").join(stream_latest.alias("t"), BAR_KEY)
    fields = _differing("s", "t")
    return joined.where(fields != "").select(
        *BAR_KEY,
        F.col("s.close").alias("stored_close"), F.col("t.close").alias("stream_close"),
        F.col("s.volume").alias("stored_volume"), F.col("t.volume").alias("stream_volume"),
        fields.alias("fields"),
    )


def latest_bar(candles: DataFrame, stream_candles: DataFrame) -> DataFrame:
    """Per series the bar with the greatest open_time; on a tie the stream row wins.

    Takes the rows as stored and as streamed. One aggregation with map-side combining picks the
    bar: among stored versions the greatest row, as ``clean_series`` does, and among streamed ones
    the latest arrival.
    """
    rest = [c for c in CANDLE_FIELDS if c != "open_time"]

    def ranked(rows, source, arrival):
        return rows.select(
            normal_symbol(F.col("symbol")).alias("symbol"), "bar_interval",
            F.struct("open_time", F.lit(source).alias("source"), arrival.alias("arrival"), *rest).alias("bar"))

    # "stream" sorts after "stored".
    both = ranked(candles, "stored", F.lit(None).cast("bigint")).unionByName(
        ranked(stream_candles, "stream", F.col("ingest_seq")))
    best = both.groupBy(*SERIES_KEYS).agg(F.max("bar").alias("bar"))
    return best.select(*[F.col("bar")[c].alias(c) for c in CANDLE_FIELDS], *SERIES_KEYS,
                       utc_day(F.col("bar.open_time")).alias("day"), F.col("bar.source").alias("source"))


def union_days(candles: DataFrame, stream_candles: DataFrame) -> DataFrame:
    """Stored rows (source ``stored``) and stream rows (``stream``), duplicates kept."""
    stored = candles.select(*CANDLE_COLUMNS, F.lit("stored").alias("source"),
                            F.lit(None).cast("bigint").alias("ingest_seq"))
    stream = stream_candles.select(*CANDLE_COLUMNS, F.lit("stream").alias("source"), "ingest_seq")
    return stored.unionByName(stream)
