"""Row layout of many time series for parallel, order-dependent work.

Indicators count rows, not time, so every bar needs its 1-based position in its
series. A window partitioned by series alone would put a whole series into one
task, and one series can hold a large share of all rows. Instead:

1. rows are counted per (series, UTC day), a table about 1,000 times smaller
   than the data; a running sum over it gives each day its row offset;
2. a row's number is its day offset plus its position inside the day, which is
   a window over one (series, day) group only;
3. numbered rows are cut into blocks of ``block_rows`` rows. A row is copied,
   flagged as halo, into the following blocks that need it as history, so a
   trailing window of up to ``halo`` + 1 rows can be computed per block.

Every group in these steps is bounded by a day or by ``block_rows`` + ``halo``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.schema import DAY_MS, SERIES_KEYS

DEFAULT_BLOCK_ROWS = 100_000


def number_rows(
    df: DataFrame,
    keys: list[str] | None = None,
    order_col: str = "open_time",
    chunk: str | None = None,
    out: str = "rn",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its series by ``order_col``.

    ``order_col`` must be unique within a series. ``chunk`` names a column that
    cuts a series into bounded pieces ordered like ``order_col``: by default
    ``day`` when present (the UTC day of an epoch-ms ``order_col``). Also adds
    ``series_rows``, the length of the row's series.
    """
    keys = list(keys or SERIES_KEYS)
    added = chunk is None and "day" not in df.columns
    chunk_col = chunk or ("day" if not added else "__chunk")
    with_chunk = df.withColumn(chunk_col, F.floor(F.col(order_col) / F.lit(DAY_MS))) if added else df
    counts = with_chunk.groupBy(*keys, chunk_col).agg(F.count(F.lit(1)).alias("__n"))
    series = Window.partitionBy(*keys)
    before = series.orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, chunk_col, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.sum("__n").over(series).alias("series_rows"),
    )
    within = Window.partitionBy(*keys, chunk_col).orderBy(order_col)
    numbered = (
        with_chunk.join(offsets, [*keys, chunk_col])
        .withColumn(out, F.col("__offset") + F.row_number().over(within))
        .drop("__offset")
        .select(*with_chunk.columns, out, "series_rows")
    )
    return numbered.drop("__chunk") if added else numbered


def explode_blocks(df: DataFrame, block_rows: int, halo: int, rn: str = "rn") -> DataFrame:
    """Add ``blk`` and ``is_halo``: each row in its own block, plus halo copies.

    Row ``r`` (1-based) is in block ``(r - 1) // block_rows``. It is also needed
    as history by every later block whose first row lies within ``halo`` rows
    after it, so it is copied there with ``is_halo`` true.
    """
    if block_rows < 1 or halo < 0:
        raise ValueError("block_rows must be positive and halo non-negative")
    own = F.floor((F.col(rn) - 1) / F.lit(block_rows)).cast("bigint")
    if halo == 0:
        return df.withColumn("blk", own).withColumn("is_halo", F.lit(False))
    last = F.floor((F.col(rn) - 1 + F.lit(halo)) / F.lit(block_rows)).cast("bigint")
    return (
        df.withColumn("__own", own)
        .withColumn("blk", F.explode(F.sequence(own, last)))
        .withColumn("is_halo", F.col("blk") != F.col("__own"))
        .drop("__own")
    )


@dataclass(frozen=True)
class Layout:
    """How rows are grouped for window and pandas work.

    ``scan`` true: whole-series mode. Groups are ``series_keys + [blk]`` row
    blocks of a numbered series (column ``rn``); smoothing state is carried
    between blocks by a scan. ``scan`` false: every group given by
    ``group_cols`` is a complete, independent series segment (for example one
    feature-job target), ordered by ``order_col``.
    """

    series_keys: tuple[str, ...] = tuple(SERIES_KEYS)
    group_cols: tuple[str, ...] = ()
    order_col: str = "rn"
    scan: bool = True
    block_rows: int = DEFAULT_BLOCK_ROWS

    @staticmethod
    def whole_series(keys: list[str] | None = None, block_rows: int = DEFAULT_BLOCK_ROWS) -> Layout:
        keys = tuple(keys or SERIES_KEYS)
        return Layout(keys, keys + ("blk",), "rn", True, block_rows)

    @staticmethod
    def segments(group_cols: list[str], order_col: str = "open_time",
                 keys: list[str] | None = None) -> Layout:
        return Layout(tuple(keys or SERIES_KEYS), tuple(group_cols), order_col, False)

    def window(self) -> Window:
        return Window.partitionBy(*self.group_cols).orderBy(self.order_col)

    def prepare(self, df: DataFrame, halo: int) -> DataFrame:
        """Assign groups (with halo copies in scan mode) and ``is_halo``."""
        if self.scan:
            if "blk" in df.columns:
                df = df.drop("blk", "is_halo")
            return explode_blocks(df, self.block_rows, halo)
        return df.withColumn("is_halo", F.lit(False))
