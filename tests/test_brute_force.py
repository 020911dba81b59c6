"""Smoothing-based indicators and feature jobs against a row-by-row restatement."""

import pandas as pd
import pytest

from candela.operators.clean import clean_series
from candela.operators.features import FeaturePipeline, default_features
from candela.operators.series import Layout
from candela.plans import named
from candela.plans.reference import reference_sql
from candela.schema import FEATURE_TABLE_COLUMNS
from candela.sources.tables import read_table

from . import brute
from .compare import assert_same_rows
from .conftest import duck

KEY = ["symbol", "bar_interval", "open_time"]


@pytest.fixture(scope="module")
def clean_pdf(data_dir):
    return duck(data_dir).execute(reference_sql("clean_series")).df()


@pytest.fixture(scope="module")
def full(clean_pdf):
    return brute.per_series(clean_pdf, brute.default_features)


def test_feature_table(spark, data_dir, full):
    assert_same_rows(named.feature_table(spark, data_dir).toPandas(), full[FEATURE_TABLE_COLUMNS])


@pytest.mark.parametrize("block_rows", [7, 250])
def test_feature_table_independent_of_block_size(spark, data_dir, full, block_rows):
    clean = clean_series(read_table(spark, data_dir, "candles"))
    out = FeaturePipeline(default_features()).transform(clean, Layout.whole_series(block_rows=block_rows))
    assert_same_rows(out.select(*FEATURE_TABLE_COLUMNS).toPandas(), full[FEATURE_TABLE_COLUMNS])


def test_dmi_wilder(spark, data_dir, clean_pdf):
    def cols(g):
        def f(c):
            return [None if brute.isnull(v) else v for v in g[c]]
        return brute.dmi_columns(f("high"), f("low"), f("close"), wilder=True)
    exp = brute.per_series(clean_pdf, cols)
    cols_out = KEY + ["high", "low", "close", "plus_DM", "minus_DM", "ADX"]
    assert_same_rows(named.dmi_wilder(spark, data_dir).toPandas(), exp[cols_out])


def _step(iv):
    return int(iv[:-1]) * {"s": 1, "m": 60, "h": 3600, "d": 86400}[iv[-1]]


def _job(clean, targets):
    out = []
    for sym, iv, d in targets:
        n = 200 // (86400 // _step(iv)) + 1
        d = pd.Timestamp(d)
        g = clean[(clean.symbol == sym) & (clean.bar_interval == iv)
                  & (clean.day >= d - pd.Timedelta(days=n)) & (clean.day <= d)]
        if g.empty:
            continue
        g = g.sort_values("open_time").reset_index(drop=True)
        cols = brute.default_features(g)
        g = g.assign(**{k: pd.Series(v, dtype="float64") for k, v in cols.items()})
        out.append(g[g.day == d])
    return pd.concat(out, ignore_index=True)[FEATURE_TABLE_COLUMNS]


def test_refresh_equals_catchup_for_the_same_day(spark, data_dir, clean_pdf):
    y = pd.Timestamp("2025-03-30")
    series = clean_pdf[clean_pdf.day == y][["symbol", "bar_interval"]].drop_duplicates()
    exp = _job(clean_pdf, [(a, b, y) for a, b in series.itertuples(index=False, name=None)])
    assert_same_rows(named.job_feature_refresh(spark, data_dir).toPandas(), exp)
    rebuilt = named.job_feature_rebuild(spark, data_dir).toPandas()
    same_day = rebuilt[pd.to_datetime(rebuilt["day"]) == y].reset_index(drop=True)
    assert_same_rows(same_day, exp)


def test_feature_table_independent_of_partition_count(spark, data_dir, full):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        out = named.feature_table(spark, data_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(out, full[FEATURE_TABLE_COLUMNS])
