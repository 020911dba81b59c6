"""Features across intervals and across series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.intervals import interval_step_sec
from candela.operators.features import Feature, FeaturePipeline
from candela.operators.reconcile import HOUR_MS, resample_hourly
from candela.operators.series import Layout, explode_blocks, number_rows
from candela.schema import SERIES_KEYS


def with_hourly_features(clean: DataFrame, features: Sequence[Feature], layout: Layout | None = None) -> DataFrame:
    """Every bar below an hour, with the hourly bar and features that were known when it opened.

    The hourly series of each fine series is resampled from it. A bar takes the latest hour that had
    closed before it opened, however old; the columns ``h_open_time``, ``h_close`` and ``h_<feature>``
    are null while none has.

    A fine bar's own hour is always in the hourly series, so the hour it may know of is the row
    before that one. That makes the look-back an equal join on the hour, and no task sorts a series.
    """
    layout = layout or Layout.whole_series()
    pipeline = FeaturePipeline(features)
    hourly = resample_hourly(clean).drop("bar_interval").withColumnRenamed("source_interval", "bar_interval")
    known = pipeline.transform(number_rows(hourly), layout)
    values = [F.col(c).alias(f"h_{c}") for c in ("open_time", "close", *pipeline.output_names())]
    blocks = explode_blocks(known.select(*SERIES_KEYS, "rn", F.col("open_time").alias("__hour"), *values),
                            layout.block_rows, 1)
    before = [F.lag(c).over(layout.window()).alias(c) for c in blocks.columns if c.startswith("h_")]
    previous = blocks.select(*SERIES_KEYS, "__hour", "is_halo", *before).where(~F.col("is_halo"))
    fine = clean.where(interval_step_sec(F.col("bar_interval")) * 1000 < HOUR_MS).select(
        *SERIES_KEYS, "open_time", "close", (F.col("open_time") - F.col("open_time") % HOUR_MS).alias("__hour"))
    return fine.join(previous, [*SERIES_KEYS, "__hour"], "left").drop("__hour", "is_halo")


def hourly_returns(clean: DataFrame) -> DataFrame:
    """(series, ``hour``, ``r``): the change of price from the hour directly before.

    An hour's price is its latest close that is not null, of series with a step of an hour or less.
    There is no return where either price is absent or the earlier one is 0. Prices are few, one an
    hour, whatever the step: a decade of a series is under 90,000 rows, which one window sorts.
    """
    fine = clean.where((interval_step_sec(F.col("bar_interval")) * 1000 <= HOUR_MS) & F.col("close").isNotNull())
    prices = fine.groupBy(*SERIES_KEYS, F.floor(F.col("open_time") / HOUR_MS).alias("hour")).agg(
        F.max_by("close", "open_time").alias("price"))
    series = Window.partitionBy(*SERIES_KEYS).orderBy("hour")
    earlier = F.when(F.lag("hour").over(series) == F.col("hour") - 1, F.lag("price").over(series))
    return prices.withColumn("r", F.try_divide(F.col("price"), earlier) - 1).where("r is not null").select(
        *SERIES_KEYS, "hour", "r")


def market_beta(returns: DataFrame) -> DataFrame:
    """How strongly each series follows the market, whose return is the plain mean of all series'.

    ``beta`` is the covariance of the two returns over the variance of the market's, over the series'
    own hours; null where the market did not move. Series with fewer than two returns are left out.
    """
    market = returns.groupBy("hour").agg(F.avg("r").alias("m"))
    return returns.join(market, "hour").groupBy(*SERIES_KEYS).agg(
        F.count("r").alias("n_hours"), F.stddev_samp("r").alias("volatility"),
        F.try_divide(F.covar_samp("r", "m"), F.var_samp("m")).alias("beta")).where("n_hours >= 2")
