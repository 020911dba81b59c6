"""Feature configurations: validate spec rows and build pipelines from them.

A spec row names a feature (``ma``, ``momentum``, ``macd`` or ``dmi``), its
windows as text and the column it reads. Validation is a DataFrame query, so a
whole configuration table is checked at once; building a pipeline reads the
rows of one named set (a configuration of a few rows) and refuses the set if
any row is invalid, before any job starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.operators.features import DMI, MA, MACD, Feature, Momentum
from candela.schema import CANDLE_FIELDS

FEATURES = ("ma", "momentum", "macd", "dmi")


def _bad_window(text: Column) -> Column:
    digits = F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))
    return ~digits | (text.try_cast("bigint") == 0)


def validate_specs(specs: DataFrame) -> DataFrame:
    """Per spec row: ``valid``, the first failing ``reason`` and the ``output_names``."""
    feature, ma_type = F.col("feature"), F.col("ma_type")
    needs_win = feature.isin("ma", "momentum", "dmi")
    reads_col = feature.isin("ma", "momentum", "macd")
    reason = (
        F.when(~F.coalesce(feature.isin(*FEATURES), F.lit(False)), "unknown_feature")
        .when((feature == "ma") & ~F.coalesce(ma_type.isin("simple", "exponential"), F.lit(False)), "bad_type")
        .when(needs_win & _bad_window(F.col("win")), "bad_window")
        .when((feature == "macd") & (_bad_window(F.col("s_win")) | _bad_window(F.col("l_win"))), "bad_window")
        .when(reads_col & ~F.coalesce(F.col("cal_col").isin(*CANDLE_FIELDS), F.lit(False)), "missing_column")
    )
    macd_tag = F.concat(F.col("s_win"), F.col("l_win"))
    names = (
        F.when(feature == "ma", F.concat(F.when(ma_type == "simple", "SMA_").otherwise("EMA_"), F.col("win")))
        .when(feature == "momentum", F.concat(F.lit("MMT_"), F.col("win")))
        .when(feature == "macd", F.concat(F.lit("MACD_"), macd_tag, F.lit(",ema9_MACD_"), macd_tag))
        .when(feature == "dmi", F.lit("plus_DM,minus_DM,ADX"))
    )
    return specs.select(
        "spec_id", "spec_set", "position", reason.isNull().alias("valid"), reason.alias("reason"),
        F.when(reason.isNull(), names).alias("output_names"),
    )


def feature_from_spec(row) -> Feature:
    if row["feature"] == "ma":
        return MA(int(row["win"]), row["ma_type"], row["cal_col"])
    if row["feature"] == "momentum":
        return Momentum(int(row["win"]), row["cal_col"])
    if row["feature"] == "macd":
        return MACD(int(row["s_win"]), int(row["l_win"]), row["cal_col"])
    return DMI(int(row["win"]))


def features_for_set(specs: DataFrame, spec_set: str) -> list[Feature]:
    """The features of ``spec_set`` in position order; ``ValueError`` if any row is invalid."""
    rows = specs.where(F.col("spec_set") == spec_set)
    checked = validate_specs(rows).where(~F.col("valid")).collect()
    if checked:
        bad = ", ".join(f"spec {r['spec_id']}: {r['reason']}" for r in checked)
        raise ValueError(f"feature set {spec_set!r} is invalid ({bad})")
    return [feature_from_spec(r) for r in rows.orderBy("position").collect()]
