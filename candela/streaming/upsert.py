"""Streaming upsert of closed candles into the day-partitioned raw table.

The raw table is partitioned by (symbol, bar_interval, day = UTC date of
open_time) and holds one row per bar. Besides the 15 candle columns it keeps
``ingest_seq``: null for rows that came from storage, the frame's arrival
number for rows that came from the stream. Each micro-batch:

1. decodes closed frames and keeps, per bar, the latest arrival in the batch;
2. reads the stored rows of the days the batch touches, through partition
   filters built from the range of touched days, so partitions outside it are
   not read;
3. merges: a stream row beats a stored row, and among stream rows the larger
   ``ingest_seq`` wins. That rule compares rows, not batches, so the final
   table does not depend on how frames are split into batches, and replaying
   a batch changes nothing;
4. replaces exactly the touched day partitions, routing every row to its own
   UTC day (also across midnight), and records the touched days.

There is no watermark: a late or corrected candle replaces the stored row of
an old day. With ``feature_root`` set, every batch also recomputes the
feature partitions of the touched days and of the later touched days whose
warm-up reads them.

The upsert runs in place (``base`` None: the raw table holds every day) or
over a ``base`` table it never writes: a day's stored rows then come from the
raw table once a batch has touched it, and from ``base`` before. Nothing is
copied up front, however large ``base`` is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candela.operators.clean import clean_series, keep_last
from candela.plans.targets import DEFAULT_MAX_WINDOW, lookback_days, read_days_of
from candela.schema import BAR_KEY, CANDLE_COLUMNS, CANDLE_SCHEMA, PARTITION_KEYS
from candela.session import shared_dir, stored_copy
from candela.sources.frames import closed_candles
from candela.sources.sinks import read_days, write_days
from candela.sources.stores import DayStore

RAW_COLUMNS = CANDLE_COLUMNS[:12] + ["ingest_seq"] + PARTITION_KEYS
RAW_SCHEMA = T.StructType(
    list(CANDLE_SCHEMA.fields[:12]) + [T.StructField("ingest_seq", T.LongType())]
    + list(CANDLE_SCHEMA.fields[12:])
)
TOUCHED_SCHEMA = T.StructType([CANDLE_SCHEMA["symbol"], CANDLE_SCHEMA["bar_interval"], CANDLE_SCHEMA["day"]])


def initialize_raw_table(candles: DataFrame, raw_root: str) -> None:
    """Write stored candles as the maintained raw table: clean, one row per bar, by UTC day."""
    rows = clean_series(candles).withColumn("ingest_seq", F.lit(None).cast("bigint"))
    write_days(rows.select(*RAW_COLUMNS), raw_root)


def read_raw(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_days(spark, raw_root, RAW_SCHEMA).select(*RAW_COLUMNS)


def merge_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per bar: stream rows beat stored rows, the larger ``ingest_seq`` wins."""
    both = stored.select(*RAW_COLUMNS).unionByName(incoming.select(*RAW_COLUMNS))
    ranked = both.withColumn("__from_stream", F.col("ingest_seq").isNotNull())
    return keep_last(ranked, BAR_KEY, ["__from_stream", "ingest_seq"]).select(*RAW_COLUMNS)


class DayUpsert:
    """``foreachBatch`` handler of the upsert (and, optionally, the feature follow-up)."""

    def __init__(self, spark: SparkSession, raw_root: str, touched_root: str, base: DataFrame | None = None,
                 feature_root: str | None = None, max_window: int = DEFAULT_MAX_WINDOW):
        shared_dir(spark)
        self.spark = spark
        self.store = DayStore(spark, raw_root, RAW_SCHEMA, base)
        self.touched_root = touched_root
        self.feature_root = feature_root
        self.max_window = max_window

    def __call__(self, frames: DataFrame, batch_id: int) -> None:
        candles = closed_candles(frames)
        latest = keep_last(candles.select(*RAW_COLUMNS), BAR_KEY, ["ingest_seq"]).checkpoint()
        folder = f"{self.touched_root}/batch={batch_id}"
        latest.select(*PARTITION_KEYS).distinct().write.mode("overwrite").parquet(folder)
        touched = self.spark.read.schema(TOUCHED_SCHEMA).parquet(folder)  # of a size that Spark knows
        self.store.replace(merge_rows(self.store.rows_of(touched), latest).checkpoint())
        if self.feature_root:
            self._refresh_features(touched)

    def _refresh_features(self, batch_touched: DataFrame) -> None:
        """Recompute the touched days and the later touched days whose warm-up reads them.

        Of the raw table and its base only the days that these read are looked at.
        """
        from candela.plans.feature_jobs import target_features, write_features

        n = lookback_days(F.col("bar_interval"), self.max_window)
        affected = batch_touched.select(
            "symbol", "bar_interval", F.explode(F.sequence(F.col("day"), F.date_add(F.col("day"), n))).alias("day"))
        targets = stored_copy(self.store.written_days(affected.distinct()), "feature-targets")
        reads = stored_copy(read_days_of(targets, self.max_window), "feature-reads")
        raw = self.store.rows_of(reads).drop("ingest_seq")
        write_features(target_features(raw, targets, max_window=self.max_window), self.feature_root)


def stored_base(candles: DataFrame) -> DataFrame:
    """Stored candles as an upsert base: clean, one row per bar, ``ingest_seq`` null."""
    return clean_series(candles).withColumn("ingest_seq", F.lit(None).cast("bigint")).select(*RAW_COLUMNS)


def read_touched(spark: SparkSession, touched_root: str) -> DataFrame:
    """Distinct (symbol, bar_interval, day) touched by any batch so far."""
    return spark.read.schema(TOUCHED_SCHEMA).parquet(touched_root).select(*PARTITION_KEYS).distinct()


def start_upsert(frames: DataFrame, handler: DayUpsert, checkpoint: str,
                 trigger: str = "availableNow") -> StreamingQuery:
    """Start the upsert over a streaming DataFrame of landed frames."""
    writer = frames.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def touched_rows(spark: SparkSession, raw_root: str, touched_root: str) -> DataFrame:
    """Rows of every touched day in the raw table, with ``ingest_seq``."""
    return read_raw(spark, raw_root).join(
        read_touched(spark, touched_root), PARTITION_KEYS, "left_semi").select(*RAW_COLUMNS)
