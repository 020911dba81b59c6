"""Streaming sources over landed kline frames.

Frames land as Parquet files (``ingest_seq``, ``value``, ``received_at``) in a
folder, or as a single file. The stream decodes them with the same column
expressions as a batch read (``candela.sources.frames``), so a batch and a
stream over the same frames give the same rows.

``closed_candle_stream`` writes every micro-batch twice, idempotently: the
candles of closed frames and the frames that cannot yield a candle, each
into a folder named after the batch id. A replayed batch overwrites its own
folder, so together with the checkpoint each frame is emitted exactly once
across restarts, and a bad frame never stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candela.schema import FRAME_SCHEMA
from candela.sources.frames import closed_candles, frame_problems


def frame_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of landed frames from a folder or a single Parquet file."""
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream reads folders or patterns. This pattern matches the one path and nothing beside it,
    # be it a file or a folder, in any file system.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _trigger(writer, trigger: str):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def closed_candle_stream(frames: DataFrame, out_root: str, checkpoint: str,
                         trigger: str = "availableNow") -> StreamingQuery:
    """Start a query writing closed candles to ``out_root/candles`` and bad frames to ``out_root/quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            closed_candles(batch).write.mode("overwrite").parquet(f"{out_root}/candles/batch={batch_id}")
            frame_problems(batch).write.mode("overwrite").parquet(f"{out_root}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = frames.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_emitted(spark: SparkSession, out_root: str, what: str = "candles") -> DataFrame:
    """Everything a closed-candle stream has emitted so far (``candles`` or ``quarantine``)."""
    return spark.read.parquet(f"{out_root}/{what}").drop("batch")


def quarantine_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Bad frames set apart by the stream, counted by reason."""
    return read_emitted(spark, out_root, "quarantine").groupBy("reason").agg(F.count(F.lit(1)).alias("n_frames"))
