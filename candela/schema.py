"""Column names and schemas of the candle tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve exchange fields of a candle, in their wire order.
CANDLE_FIELDS = [
    "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_volume", "num_trades", "taker_buy_base", "taker_buy_quote", "ignore",
]
LONG_FIELDS = {"open_time", "close_time", "num_trades", "ignore"}
PRICE_FIELDS = ["open", "high", "low", "close"]

SERIES_KEYS = ["symbol", "bar_interval"]
PARTITION_KEYS = ["symbol", "bar_interval", "day"]
BAR_KEY = ["symbol", "bar_interval", "open_time"]

# The twelve fields followed by the partition values.
CANDLE_COLUMNS = CANDLE_FIELDS + PARTITION_KEYS


def _field_type(name: str) -> T.DataType:
    return T.LongType() if name in LONG_FIELDS else T.DoubleType()


CANDLE_FIELDS_SCHEMA = T.StructType([T.StructField(c, _field_type(c)) for c in CANDLE_FIELDS])

CANDLE_SCHEMA = T.StructType(
    list(CANDLE_FIELDS_SCHEMA.fields)
    + [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)

FRAME_SCHEMA = T.StructType([
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# Stream payload key for each candle field; keys are case-sensitive.
FRAME_KEYS = {
    "open_time": "t", "open": "o", "high": "h", "low": "l", "close": "c",
    "volume": "v", "close_time": "T", "quote_volume": "q", "num_trades": "n",
    "taker_buy_base": "V", "taker_buy_quote": "Q", "ignore": "B",
}

# The default production feature set, and the 19 columns it appends.
DEFAULT_MA_WINDOWS = [5, 10, 20, 50, 200]
DEFAULT_MOMENTUM_WINDOWS = [20, 50, 100, 200]
FEATURE_COLUMNS = (
    [f"SMA_{n}" for n in DEFAULT_MA_WINDOWS]
    + [f"EMA_{n}" for n in DEFAULT_MA_WINDOWS]
    + [f"MMT_{n}" for n in DEFAULT_MOMENTUM_WINDOWS]
    + ["MACD_1226", "ema9_MACD_1226", "plus_DM", "minus_DM", "ADX"]
)
FEATURE_TABLE_COLUMNS = CANDLE_COLUMNS + FEATURE_COLUMNS
FEATURE_TABLE_SCHEMA = T.StructType(
    list(CANDLE_SCHEMA.fields) + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS])

DAY_MS = 86_400_000
