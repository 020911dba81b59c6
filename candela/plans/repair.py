"""Repair of stream outages from the history API.

A stream that was cut off delivers nothing of what it missed. ``stream_gaps`` finds the runs of bars
that never came, as windows to request; ``repair_gaps`` merges the bars that responses hold into the
raw table. It fills holes only: a bar that is there already is never replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.intervals import step_ms
from candela.operators.clean import keep_last, normal_symbol
from candela.operators.quality import missing_bars
from candela.plans.targets import DAY_KEYS
from candela.schema import BAR_KEY, DAY_MS, SERIES_KEYS
from candela.session import stored_copy
from candela.sources.pages import page_dedupe
from candela.sources.stores import DayStore


@dataclass
class Repair:
    repaired: DataFrame  # bars merged into the table, with the page they came from
    missing: DataFrame   # runs of bars that no response holds either


def gaps(bars: DataFrame, as_of_ms: int) -> DataFrame:
    """Runs of bars missing in the days that ``bars`` cover, for intervals of a day or less."""
    return missing_bars(bars.where(step_ms(F.col("bar_interval")) <= DAY_MS), as_of_ms)


def stream_gaps(delivered: DataFrame, as_of_ms: int) -> DataFrame:
    """Runs of bars that the stream never delivered, in the days of which it delivered any.

    ``delivered`` holds closed candles as they came, repeats included. A run lies on the day's grid
    of bar times and ends at midnight; bars that had not closed by ``as_of_ms`` aren't missing.
    """
    return gaps(delivered.select(*SERIES_KEYS, "day", "open_time").distinct(), as_of_ms)


def bars_in_gaps(bars: DataFrame, runs: DataFrame) -> DataFrame:
    """The ``bars`` that lie in one of the ``runs``, on its grid.

    Every bar takes the latest run that began by then and is compared with that one alone. The sort
    is by series and day, so it stays linear however many runs a day has.
    """
    order = Window.partitionBy(*DAY_KEYS).orderBy("__at", "__is_bar")
    row = F.struct(*bars.columns)
    both = runs.select(*DAY_KEYS, F.col("gap_start").alias("__at"), F.lit(False).alias("__is_bar"),
                       F.struct("gap_start", "gap_end").alias("__run"), F.lit(None).cast(bars.select(row).schema[0].dataType).alias("__bar"))
    both = both.unionByName(bars.select(
        *DAY_KEYS, F.col("open_time").alias("__at"), F.lit(True).alias("__is_bar"),
        F.lit(None).cast(both.schema["__run"].dataType).alias("__run"), row.alias("__bar")))
    run = F.last("__run", ignorenulls=True).over(order)
    found = both.withColumn("__run", run).where(
        F.col("__is_bar") & (F.col("__at") <= F.col("__run.gap_end"))
        & ((F.col("__at") - F.col("__run.gap_start")) % step_ms(F.col("bar_interval")) == 0))
    return found.select("__bar.*")


def history_bars(pages: DataFrame, days: DataFrame) -> DataFrame:
    """One row per bar of ``days`` that landed responses hold, of the highest ``page_id``."""
    spelled = normal_symbol(F.col("symbol"))
    wanted = days.select(*[F.col(c).alias(f"__{c}") for c in DAY_KEYS])
    asked = pages.join(wanted, (spelled == F.col("__symbol")) & (F.col("bar_interval") == F.col("__bar_interval"))
                       & (F.col("day") == F.col("__day")), "left_semi")
    return keep_last(page_dedupe(asked).withColumn("symbol", spelled), BAR_KEY, ["page_id"])


def repair_gaps(store: DayStore, days: DataFrame, pages: DataFrame, as_of_ms: int) -> Repair:
    """Fill the holes that ``days`` of the table have with bars of landed history responses.

    Only days that gain a bar are written. A second run finds nothing to repair, as every bar that
    the responses hold is there then.
    """
    runs = stored_copy(gaps(store.rows_of(days), as_of_ms), "gap-runs")
    history = history_bars(pages, runs.select(*DAY_KEYS).distinct())
    repaired = stored_copy(bars_in_gaps(history, runs), "repaired-bars")
    touched = stored_copy(repaired.select(*DAY_KEYS).distinct(), "repaired-days")
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in store.schema if f.name not in repaired.columns]
    filled = repaired.select("*", *extra).select(*store.columns)
    store.replace(store.rows_of(touched).unionByName(filled).checkpoint())
    return Repair(repaired, gaps(store.rows_of(days), as_of_ms))
