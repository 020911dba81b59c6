"""Maintained tables of bars, one partition per (symbol, interval, day).

A ``DayStore`` may lie over a ``base`` that it never writes, such as a table of another system: a
day's rows come from the store once it was written there, and from ``base`` before. So work can
begin on a table of any size without copying it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.schema import CANDLE_SCHEMA, PARTITION_KEYS
from candela.sources.sinks import read_days, write_days

DAYS_SCHEMA = T.StructType([CANDLE_SCHEMA[c] for c in PARTITION_KEYS])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*PARTITION_KEYS).agg(F.count(F.lit(1)).alias(name))


class DayStore:
    """Bars by day, read and replaced a day at a time.

    ``base`` holds one row per bar, with ``day`` as the UTC date of open_time. Rows that were read
    from the store must be checkpointed before they are written back to it.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, base: DataFrame | None = None):
        self.spark, self.root, self.schema = spark, root, schema
        self.columns = schema.names
        self.base = base.select(*self.columns) if base is not None else None

    def exists(self) -> bool:
        return path_exists(self.spark, self.root)

    def _own(self) -> DataFrame:
        return read_days(self.spark, self.root, self.schema).select(*self.columns)

    def written(self, days: DataFrame) -> DataFrame:
        """The store's own rows of ``days``, reading only their partitions.

        Both sides are cut to the range from the first to the last wanted day, which prunes the
        partitions of all others; the semi-join keeps exactly the wanted days, and prunes further
        where Spark finds their table small enough to filter the scan with.
        """
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        first, last = days.agg(F.min("day"), F.max("day")).first()
        between = F.col("day").between(F.lit(first), F.lit(last))
        return self._own().where(between).join(days.where(between), PARTITION_KEYS, "left_semi").select(*self.columns)

    def _own_counts(self, name: str) -> DataFrame:
        return _counts(self._own(), name)

    def written_days(self, days: DataFrame) -> DataFrame:
        """Which of ``days`` the store holds itself."""
        return self.written(days).select(*PARTITION_KEYS).distinct()

    def rows_of(self, days: DataFrame) -> DataFrame:
        """The rows of ``days``: from the store where it holds the day, else from ``base``."""
        if not self.exists():
            if self.base is None:
                return self.spark.createDataFrame([], self.schema)
            return self.base.join(days, PARTITION_KEYS, "left_semi").select(*self.columns)
        if self.base is None:
            return self.written(days)
        own = self.written_days(days)
        other = days.join(own, PARTITION_KEYS, "left_anti")
        return self.written(own).unionByName(
            self.base.join(other, PARTITION_KEYS, "left_semi").select(*self.columns))

    def bar_counts(self, name: str = "n_bars") -> DataFrame:
        """Bars of every day that has any. Of the store itself no bars are read."""
        base = _counts(self.base, name) if self.base is not None else None
        if not self.exists():
            return base if base is not None else self.spark.createDataFrame([], DAYS_SCHEMA).withColumn(name, F.lit(0))
        own = self._own_counts(name)
        return own if base is None else own.unionByName(base.join(own, PARTITION_KEYS, "left_anti"))

    def replace(self, rows: DataFrame) -> None:
        """Replace the days that ``rows`` hold, and no others."""
        write_days(rows.select(*self.columns), self.root)


class VersionedDayStore(DayStore):
    """A ``DayStore`` for jobs that replace thousands of days at once.

    A folder and a file for each day take longer to make than the bars of a day take to write. So
    each ``replace`` writes all its days into the few files of a new version, and then lists them in
    a small table. A day's rows are those of the last version that lists it; a write that was cut off
    lists none. Replaced rows stay on disk. Allow one writer per table.
    """

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.root}/days")

    def _days(self) -> DataFrame:
        """(symbol, bar_interval, day, version, n_rows) of the last version of each day."""
        schema = T.StructType([*DAYS_SCHEMA, T.StructField("n_rows", T.LongType()), T.StructField("version", T.LongType())])
        return (self.spark.read.schema(schema).parquet(f"{self.root}/days").groupBy(*PARTITION_KEYS)
                .agg(F.max(F.struct("version", "n_rows")).alias("last")).select(*PARTITION_KEYS, "last.*"))

    def _own(self) -> DataFrame:
        schema = T.StructType([*self.schema, T.StructField("version", T.LongType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/rows").alias("r")
        same = [F.col(f"r.{key}").eqNullSafe(F.col(f"d.{key}")) for key in [*PARTITION_KEYS, "version"]]
        return rows.join(self._days().alias("d"), same, "left_semi").select(*self.columns)

    def _own_counts(self, name: str) -> DataFrame:
        return self._days().select(*PARTITION_KEYS, F.col("n_rows").alias(name))

    def written_days(self, days: DataFrame) -> DataFrame:
        return days.select(*PARTITION_KEYS).distinct().join(self._days(), PARTITION_KEYS, "left_semi")

    def replace(self, rows: DataFrame) -> None:
        version = f"version={self._next_version()}"
        data = rows.select(*self.columns).repartition(*PARTITION_KEYS)
        data.sortWithinPartitions(*PARTITION_KEYS, "open_time").write.parquet(f"{self.root}/rows/{version}")
        written = self.spark.read.schema(self.schema).parquet(f"{self.root}/rows/{version}")
        _counts(written, "n_rows").write.parquet(f"{self.root}/days/{version}")

    def _next_version(self) -> int:
        """One more than the last version that was begun."""
        folder = f"{self.root}/rows"
        if not path_exists(self.spark, folder):
            return 1
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [status.getPath().getName() for status in found]
        return 1 + max((int(name.removeprefix("version=")) for name in names if name.startswith("version=")), default=0)
