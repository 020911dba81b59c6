"""The paged history scan against an in-process fake API."""

import json

from candela.plans.backfill import scan_day

DAY = 1_704_067_200_000
MINUTE = 60_000


def bar(t):
    return [t, "1", "1", "1", "1", "1", t + MINUTE - 1, "1", 1, "1", "1", "0"]


def fake_api(failures=0, stall_at=None):
    """A made-up API serving a full 1m day, failing the first ``failures`` attempts of every request."""
    def fetch(symbol, interval, start, end, limit, attempt):
        if attempt <= failures:
            return 503, '{"code": -1}'
        if stall_at is not None and start >= stall_at:
            times = list(range(stall_at - limit * MINUTE, stall_at, MINUTE))
        else:
            times = list(range(start, end + 1, MINUTE))[:limit]
        return 200, json.dumps([bar(t) for t in times])
    return fetch


def bars_of(rows):
    return [b for r in rows if r[5] == 200 for b in json.loads(r[6])]


def test_full_day_takes_two_pages():
    rows, outcome = scan_day(fake_api(), "AAAUSD", "1m", DAY, MINUTE, limit=1000)
    pages = [len(json.loads(r[6])) for r in rows]
    assert pages[:2] == [1000, 440] and outcome == "complete"


def test_four_failures_then_success():
    rows, outcome = scan_day(fake_api(failures=4), "AAAUSD", "1m", DAY, MINUTE)
    assert outcome == "complete" and len({b[0] for b in bars_of(rows)}) == 1440


def test_five_failures_fail_the_day():
    rows, outcome = scan_day(fake_api(failures=5), "AAAUSD", "1m", DAY, MINUTE)
    assert outcome == "failed" and len(rows) == 5


def test_stalled_page_stops_the_scan():
    rows, outcome = scan_day(fake_api(stall_at=DAY + 500 * MINUTE), "AAAUSD", "1m", DAY, MINUTE, limit=500)
    assert outcome == "stalled"


def test_empty_day():
    def fetch(*_):
        return 200, "[]"
    rows, outcome = scan_day(fetch, "AAAUSD", "1m", DAY, MINUTE)
    assert outcome == "empty" and len(rows) == 1


def test_scan_on_executors_feeds_the_backfill(spark):
    import datetime as dt
    import tempfile

    from candela.plans.backfill import run_backfill, scan_history

    hour = 3_600_000

    def fetch(symbol, interval, start, end, limit, attempt):
        # A made-up API: hourly bars for any day, failing every first attempt.
        if attempt == 1:
            return 429, '{"code": -1003}'
        times = list(range(start, end + 1, hour))[:limit]
        return 200, json.dumps([[t, "2", "3", "1", "2", "5", t + hour - 1, "10", 4, "2", "4", "0"] for t in times])

    plan = spark.createDataFrame(
        [("AAAUSD", "1h", dt.date(2024, 1, 1), DAY, 10, "parquet"),
         ("AAAUSD", "1h", dt.date(2024, 1, 2), DAY + 24 * hour, 10, "csv")],
        "symbol string, bar_interval string, day date, start_ms bigint, page_limit int, file_type string")
    log = scan_history(plan, fetch, partitions=2)
    rows = log.collect()
    assert {r.outcome for r in rows} == {"complete"}
    assert sorted({(r.day.isoformat(), r.page_no) for r in rows if r.http_status == 200}) == [
        ("2024-01-01", 1), ("2024-01-01", 2), ("2024-01-01", 3),
        ("2024-01-02", 1), ("2024-01-02", 2), ("2024-01-02", 3)]
    roots = {"parquet": tempfile.mkdtemp(prefix="bf-p-"), "csv": tempfile.mkdtemp(prefix="bf-c-")}
    result = run_backfill(spark, plan, log, dt.datetime(2024, 1, 9), roots)
    written = result.written.collect()
    assert len(written) == 48 and len({r.open_time for r in written}) == 48
    assert result.failed.count() == 0 and result.alerts.count() == 0
