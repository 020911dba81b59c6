"""Every plan with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from candela.plans import named
from candela.plans.reference import reference_names, reference_sql

from .compare import assert_same_rows
from .conftest import duck


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_sql(spark, data_dir, name):
    expected = duck(data_dir).execute(reference_sql(name)).df()
    actual = getattr(named, name)(spark, data_dir).toPandas()
    assert_same_rows(actual, expected, label=name)


# Queries whose input handling the odd tables (nulls, repeated rows and keys) exercise.
ODD = ["clean_series", "candle_validation", "duplicate_key_report", "daily_completeness", "decode_pages",
       "page_dedupe", "failed_fetch_days", "decode_frames", "frame_quarantine", "dedupe_keep_last",
       "partition_names", "watchlist_validation", "missing_bars", "job_backfill", "stream_upsert", "sma",
       "stream_gap_runs", "job_gap_repair", "job_market_beta"]
