"""Comparison of stored feature rows with what they would be now.

A feature row is right for the raw bars of the day it was written. Bars that come late or are
corrected change their own day and, through the warm-up, days after it; no file tells that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.schema import CANDLE_FIELDS, FEATURE_COLUMNS, LONG_FIELDS, PARTITION_KEYS

COMPARED = [c for c in CANDLE_FIELDS if c != "open_time"] + FEATURE_COLUMNS
# A difference counts beyond this share of the larger value, plus this share of the bar's close.
RELATIVE, OF_CLOSE = 1e-6, 1e-9


def _differs(name: str) -> Column:
    def value(side):
        column = F.col(f"{side}.{name}").cast("double")
        return column if name in LONG_FIELDS else F.when(~F.isnan(column), column)

    a, b = value("s"), value("r")
    close = F.coalesce(F.abs(F.col("r.close")), F.lit(0.0))
    apart = F.abs(a - b) > F.lit(RELATIVE) * F.greatest(F.abs(a), F.abs(b)) + F.lit(OF_CLOSE) * close
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))


def feature_drift(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Days whose ``stored`` feature rows differ from the ``recomputed`` ones, and in what.

    Both have normalised keys and ``day`` as the UTC date of open_time. A stored bar may repeat; it
    has changed if any of its rows differs. Rows are reduced to a bar and a set of bits, and bars to
    days, both before their shuffle as far as they meet.
    """
    key = [*PARTITION_KEYS, "open_time"]
    sides = [df.select(*key, F.struct(*COMPARED).alias(name)) for df, name in ((stored, "s"), (recomputed, "r"))]
    both = F.col("s").isNotNull() & F.col("r").isNotNull()
    bits = reduce(Column.bitwiseOR, [F.when(_differs(c), F.lit(1 << i).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
                                     for i, c in enumerate(COMPARED)])
    bars = sides[0].join(sides[1], key, "full").select(
        *key, F.col("s").isNotNull().alias("stored"), F.col("r").isNotNull().alias("recomputed"),
        F.when(both, bits).otherwise(F.lit(0)).alias("bits")).groupBy(*key).agg(
        F.max("stored").alias("stored"), F.max("recomputed").alias("recomputed"), F.bit_or("bits").alias("bits"))
    days = bars.groupBy(*PARTITION_KEYS).agg(
        F.count_if("stored").alias("n_stored"), F.count_if(~F.col("stored")).alias("n_missing"),
        F.count_if(~F.col("recomputed")).alias("n_extra"), F.count_if(F.col("bits") != 0).alias("n_changed"),
        F.bit_or("bits").alias("bits"))
    names = F.concat_ws(",", *[F.when(F.col("bits").bitwiseAND(1 << i) != 0, F.lit(c)) for i, c in enumerate(COMPARED)])
    return days.where("n_missing > 0 or n_extra > 0 or n_changed > 0").select(
        *PARTITION_KEYS, "n_stored", "n_missing", "n_extra", "n_changed", names.alias("fields"))
