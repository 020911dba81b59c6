"""Stored file listing: parse names into partitions and build the inventory.

Files are named ``<layer>/<interval>/<YYYY>/<SYMBOL>_<YYYYMMDD>[_<HH>].<ext>``
with layer ``raw`` or ``features`` and ext ``parquet`` or ``csv``; the ``1s``
series is filed by hour. A listing can come from any source with ``path``
and ``size_bytes`` columns, for example Spark's ``binaryFile`` reader
(``list_files``) or a catalog export.

Tables that the sinks wrote have one folder per (symbol, interval, day) instead;
``table_files`` lists them. Work finding accepts either listing, or both together
through ``stored_partitions``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators.clean import normal_symbol

NAME_PATTERN = r"^(raw|features)/([^/]+)/([0-9]{4})/([^/_]+)_([0-9]{8})(_([0-9]{2}))?\.(parquet|csv)\z"


def partition_names(files: DataFrame) -> DataFrame:
    """One row per file: ``valid`` and its layer, interval, symbol, day, hour and ext."""
    path = F.col("path")

    def part(i):
        return F.regexp_extract(path, NAME_PATTERN, i)

    matched = path.rlike(NAME_PATTERN)
    stamp = F.try_to_timestamp(part(5), F.lit("yyyyMMdd"))
    day = stamp.cast("date")
    real_date = day.isNotNull() & (F.date_format(day, "yyyyMMdd") == part(5))
    hour_text = part(7)
    hour_ok = (hour_text == "") | (hour_text.try_cast("int").between(0, 23))
    valid = F.coalesce(
        matched & real_date & (F.year(day) == part(3).try_cast("int")) & hour_ok, F.lit(False)
    )
    return files.select(
        "path",
        valid.alias("valid"),
        F.when(valid, part(1)).alias("layer"),
        F.when(valid, part(2)).alias("bar_interval"),
        F.when(valid, F.upper(part(4))).alias("symbol"),
        F.when(valid, day).alias("day"),
        F.when(valid & (hour_text != ""), hour_text.try_cast("int")).alias("hour"),
        F.when(valid, part(8)).alias("ext"),
        "size_bytes",
    )


PARTITION_FILE_COLUMNS = ["layer", "symbol", "bar_interval", "day", "ext", "size_bytes"]


def valid_partition_files(files: DataFrame) -> DataFrame:
    """The partition of each file with a valid name; a listing without paths has them already."""
    return partition_names(files).where("valid") if "path" in files.columns else files


def stored_partitions(*listings: DataFrame) -> DataFrame:
    """One row per file of all listings, whether of named day files or of the sinks' tables."""
    parts = [valid_partition_files(files).select(*PARTITION_FILE_COLUMNS) for files in listings]
    return reduce(DataFrame.unionByName, parts)


def partition_inventory(files: DataFrame, candles: DataFrame) -> DataFrame:
    """One row per (layer, symbol, bar_interval, day) of valid files.

    ``n_files``, ``size_bytes`` (summed; hourly files add up), ``formats`` (the
    distinct extensions, sorted, joined by ``,``) and, for raw partitions,
    ``n_rows``: stored candle rows under that upper-cased symbol, interval and
    day label (0 if none).
    """
    parts = valid_partition_files(files).groupBy("layer", "symbol", "bar_interval", "day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("size_bytes"),
        F.array_join(F.array_sort(F.collect_set("ext")), ",").alias("formats"),
    )
    counts = candles.groupBy(
        normal_symbol(F.col("symbol")).alias("symbol"), "bar_interval", "day"
    ).agg(F.count(F.lit(1)).alias("__n"))
    joined = parts.join(counts, ["symbol", "bar_interval", "day"], "left")
    return joined.select(
        "layer", "symbol", "bar_interval", "day", "n_files", "size_bytes", "formats",
        F.when(F.col("layer") == "raw", F.coalesce("__n", F.lit(0)).cast("bigint")).alias("n_rows"),
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` as ``path`` (relative to root), ``size_bytes``, ``modified_at``.

    Only metadata is read: the ``binaryFile`` source with its ``content``
    column pruned.
    """
    root = root.rstrip("/")
    listed = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select("path", "length", "modificationTime")
    )
    rel = F.regexp_replace(F.col("path"), r"^file:", "")
    return listed.select(
        F.substring_index(rel, root + "/", -1).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


HIVE_PATTERN = r"symbol=([^/]+)/bar_interval=([^/]+)/day=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\.(parquet|csv)\z"


def table_files(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """One row per file of a day-partitioned table written by the sinks, from file metadata only."""
    listed = list_files(spark, root).where(F.col("path").rlike(HIVE_PATTERN))

    def part(i):
        return F.regexp_extract("path", HIVE_PATTERN, i)

    return listed.select(
        F.lit(layer).alias("layer"), F.url_decode(part(1)).alias("symbol"),
        F.url_decode(part(2)).alias("bar_interval"), F.to_date(part(3)).alias("day"), part(4).alias("ext"),
        "size_bytes")


def table_inventory(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """Inventory of a day-partitioned table written by the sinks, in ``partition_inventory``'s layout.

    One row per (symbol, bar_interval, day) with its files, summed bytes and formats. ``n_rows`` is
    null; row counts come from the data itself where needed.
    """
    return table_files(spark, root, layer).groupBy("symbol", "bar_interval", "day").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("size_bytes"),
        F.array_join(F.array_sort(F.collect_set("ext")), ",").alias("formats"),
    ).select(F.lit(layer).alias("layer"), "symbol", "bar_interval", "day", "n_files", "size_bytes", "formats",
             F.lit(None).cast("bigint").alias("n_rows"))
