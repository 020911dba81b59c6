"""Physical-plan checks: filters reach the scan, no row-at-a-time Python, bounded window groups."""

from candela.plans import named


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_filter_reaches_the_scan(spark, data_dir):
    text = plan_text(named.scan_day_range(spark, data_dir))
    assert "PushedFilters" in text and "day" in text.split("PushedFilters")[1][:300]


def test_feature_table_has_no_row_at_a_time_python(spark, data_dir):
    text = plan_text(named.feature_table(spark, data_dir))
    assert "BatchEvalPython" not in text
    assert "FlatMapCoGroupsInPandas" in text


def test_no_window_is_partitioned_by_series_alone(spark, data_dir):
    df = named.feature_table(spark, data_dir)
    for line in plan_text(df).splitlines():
        if "Window [" in line and "partitionBy" not in line:
            continue
    text = df._jdf.queryExecution().optimizedPlan().toString()
    for line in text.splitlines():
        if line.strip().startswith("Window") or " Window " in line:
            assert "blk" in line or "__chunk" in line or "candles" not in line, line
