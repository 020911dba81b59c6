"""Day-partitioned table sinks.

A write replaces exactly the (symbol, bar_interval, day) partitions present in
the DataFrame and leaves every other partition untouched (dynamic partition
overwrite, set per write so a static overwrite can never erase the table). An
empty write removes nothing. Rows are shuffled by partition key first so every
day partition is written as one file by one task.

Plain Parquet and CSV tables have no transactions: allow one writer per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candela.operators.clean import clean_series
from candela.schema import CANDLE_COLUMNS, CANDLE_SCHEMA, PARTITION_KEYS
from candela.sources.tables import read_day_files

FORMATS = ("parquet", "csv")


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"file type must be one of {FORMATS}, got {fmt!r}")
    return fmt


def write_days(df: DataFrame, path: str, fmt: str = "parquet",
               partition_cols: list[str] | None = None) -> None:
    """Replace the day partitions of ``df`` in the table at ``path``."""
    check_format(fmt)
    cols = list(partition_cols or PARTITION_KEYS)
    order = [c for c in ("open_time",) if c in df.columns]
    # An explicit partition count keeps the write parallel: left to AQE, a small
    # DataFrame would be coalesced into one task writing every day file in turn.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = df.repartition(parts, *cols).sortWithinPartitions(*cols, *order)
    writer = (
        data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols)
    )
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def write_report(root: str, **tables: DataFrame) -> None:
    """Write what a job has to report, one Parquet table each, into the new folder ``root``."""
    for name, table in tables.items():
        table.write.parquet(f"{root.rstrip('/')}/{name}")


def import_day_files(spark: SparkSession, root: str, raw_root: str, fmt: str = "parquet") -> DataFrame:
    """Take over a store of day files (see ``read_day_files``) into the raw table at ``raw_root``.

    Each bar goes to the UTC day of its open_time, whatever day its file names. Bars repeated within
    or across files become one, as ``clean_series`` chooses. Returns the table, read back.
    """
    write_days(clean_series(read_day_files(spark, root, fmt=fmt)).select(*CANDLE_COLUMNS), raw_root)
    return read_days(spark, raw_root, CANDLE_SCHEMA).select(*CANDLE_COLUMNS)


def read_days(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a day-partitioned table with an explicit schema (partition columns included)."""
    check_format(fmt)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)
