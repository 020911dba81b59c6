"""Readers of the stored tables, each with an explicit schema.

A data folder holds one Parquet table per name (``candles``,
``kline_frames``, ``history_pages``, ``stored_files``, ``watchlist``,
``feature_specs``). Reading with the declared schema skips inference and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators.clean import normal_symbol
from candela.schema import CANDLE_FIELDS_SCHEMA, CANDLE_SCHEMA, FEATURE_TABLE_SCHEMA, FRAME_SCHEMA
from candela.session import ship_package

HISTORY_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("bar_interval", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("page_no", T.IntegerType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("start_ms", T.LongType()), T.StructField("end_ms", T.LongType()),
    T.StructField("page_limit", T.IntegerType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
])

STORED_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("bar_interval", T.StringType()), T.StructField("since", T.DateType()),
    T.StructField("until", T.DateType()), T.StructField("file_type", T.StringType()),
    T.StructField("tz", T.StringType()), T.StructField("active", T.BooleanType()),
])

FEATURE_SPECS_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()), T.StructField("spec_set", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
    T.StructField("ma_type", T.StringType()), T.StructField("win", T.StringType()),
    T.StructField("s_win", T.StringType()), T.StructField("l_win", T.StringType()),
    T.StructField("cal_col", T.StringType()),
])

SCHEMAS = {
    "candles": CANDLE_SCHEMA,
    "kline_frames": FRAME_SCHEMA,
    "history_pages": HISTORY_PAGES_SCHEMA,
    "stored_files": STORED_FILES_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "feature_specs": FEATURE_SPECS_SCHEMA,
    "feature_rows": FEATURE_TABLE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder with its declared schema."""
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_day_files(spark: SparkSession, root: str, bar_interval: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Candles stored as ``<root>/<interval>/<YYYY>/<SYMBOL>_<YYYYMMDD>[_<HH>].<fmt>``.

    Interval, symbol and day stand only in the path, and are taken from there; the symbol is all that
    stands before the date, trimmed and upper-cased. ``bar_interval`` names the interval of a store
    without folders for it. Files with other names, such as leftovers of a writer, are left out. The
    number fields may be stored in any numeric type.
    """
    reader = spark.read.format(fmt).option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{fmt}")
    if fmt == "csv":
        reader = reader.option("header", True).schema(CANDLE_FIELDS_SCHEMA)
    folder = "" if bar_interval else r"([^/]+)/[0-9]{4}/"
    # File paths come percent-encoded, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    parts = rf"{folder}([^/]+)_([0-9]{{8}})(_[0-9]{{2}})?\.{fmt}\z"

    def part(i):
        return F.regexp_extract("__path", parts, i if bar_interval is None else i - 1)

    day = F.try_to_timestamp(part(3), F.lit("yyyyMMdd")).cast("date")
    return reader.load(root).withColumn("__path", path).where(F.col("__path").rlike(parts)).select(
        *[F.col(field.name).cast(field.dataType) for field in CANDLE_FIELDS_SCHEMA],
        normal_symbol(part(2)).alias("symbol"), (F.lit(bar_interval) if bar_interval else part(1)).alias("bar_interval"),
        day.alias("day")).where("day is not null")


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
