"""UTC day arithmetic on epoch-millisecond columns.

All results are independent of the session time zone: days are computed with
integer arithmetic on the epoch, never through a zoned timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.schema import DAY_MS


def utc_day(epoch_ms: Column) -> Column:
    """UTC calendar date of an epoch-ms instant."""
    return F.date_from_unix_date(F.floor(epoch_ms / F.lit(DAY_MS)).cast("int"))


def day_start_ms(day: Column) -> Column:
    """UTC midnight of a date, in epoch ms."""
    return F.unix_date(day).cast("bigint") * F.lit(DAY_MS)


def day_end_ms(day: Column) -> Column:
    """Next UTC midnight after the start of ``day``: the exclusive end of the day."""
    return day_start_ms(day) + F.lit(DAY_MS)


def month_start(day: Column) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(day, "month")


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp column."""
    return F.unix_millis(ts)
