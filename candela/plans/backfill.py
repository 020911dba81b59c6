"""Raw backfill: fetch missing or undersized days and replace their partitions.

The target days come from ``targets.fetch_plan``. Responses of the paged
history API are a table in the landed-pages schema, whether they were
recorded earlier or fetched now by ``scan_history``; from there the job is
pure DataFrame work:

1. a day with a request that never got HTTP 200 is failed: reported, not written;
2. HTTP-200 bodies are decoded strictly (a malformed body fails the job);
3. bars outside the requested day, or not closed by ``as_of``, are dropped,
   and each bar keeps its latest response (fetched_at, then page_no);
4. each day's completeness is checked; incomplete days are alerted but written;
5. days are written as Parquet or CSV with a header, as their entry says,
   replacing only the fetched day partitions. Empty days write nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.days import utc_day
from candela.functions.intervals import bars_per_day
from candela.operators.clean import keep_last, normal_symbol
from candela.plans.targets import DAY_KEYS
from candela.schema import CANDLE_COLUMNS, CANDLE_SCHEMA, DAY_MS
from candela.sources.pages import decode_pages, in_page_day
from candela.sources.sinks import read_days, write_days, write_report
from candela.sources.stores import DayStore

MAX_ATTEMPTS = 5
COMPLETE_RATIO = 0.99


@dataclass
class BackfillResult:
    written: DataFrame      # candle rows of the written days
    failed: DataFrame       # days with a request that failed every attempt
    empty: DataFrame        # target days without any bar
    alerts: DataFrame       # written days below the completeness ratio


def target_responses(plan: DataFrame, pages: DataFrame) -> DataFrame:
    """Landed responses of the target days (symbol matched upper-cased)."""
    keyed = pages.withColumn("symbol", normal_symbol(F.col("symbol")))
    return keyed.join(plan.select(*DAY_KEYS), DAY_KEYS, "left_semi")


def failed_days(responses: DataFrame) -> DataFrame:
    """Days with a page number that has no HTTP-200 attempt."""
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    per_page = responses.groupBy(*DAY_KEYS, "page_no").agg(F.max(ok).alias("__ok"))
    return per_page.where(~F.col("__ok")).select(*DAY_KEYS).distinct()


def fetched_bars(responses: DataFrame, as_of_ms: int) -> DataFrame:
    """Decoded bars of successful days, inside their day, closed by ``as_of_ms``, one per bar."""
    good = responses.join(failed_days(responses), DAY_KEYS, "left_anti")
    decoded = in_page_day(decode_pages(good, keep=["fetched_at", "page_no"]))
    closed = decoded.where(F.col("close_time") < F.lit(as_of_ms))
    best = keep_last(
        closed.select(*CANDLE_COLUMNS, "fetched_at", "page_no", "position"),
        ["symbol", "bar_interval", "open_time"], ["fetched_at", "page_no", "position"],
    )
    return best.select(*[c for c in CANDLE_COLUMNS if c != "day"], utc_day(F.col("open_time")).alias("day"))


def day_completeness(bars: DataFrame) -> DataFrame:
    counts = bars.groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias("n_rows"))
    expected = bars_per_day(F.col("bar_interval"))
    ratio = F.try_divide(F.col("n_rows").cast("double"), expected)
    return counts.select(*DAY_KEYS, "n_rows", expected.alias("expected"), ratio.alias("ratio"))


def run_backfill(spark: SparkSession, plan: DataFrame, pages: DataFrame, as_of: dt.datetime,
                 raw_roots: dict[str, str | DayStore], report_root: str | None = None) -> BackfillResult:
    """Fetch the planned days from ``pages`` and write them to ``raw_roots[file_type]``, a folder or a store.

    The days that failed, were empty or are incomplete are also written to the tables ``failed``,
    ``empty`` and ``alerts`` of ``report_root``, a new folder for each run, where one is given.
    """
    from candela.session import shared_dir
    shared_dir(spark)
    as_of_ms = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    # Stored once: ``pages`` may be a scan that asks an API whenever it is read.
    responses = target_responses(plan, pages).checkpoint()
    failed = failed_days(responses).checkpoint()
    # Decoded once and kept in the shared folder: each format's write reads it.
    bars = fetched_bars(responses, as_of_ms).join(plan.select(*DAY_KEYS, "file_type"), DAY_KEYS).checkpoint()
    for fmt, root in raw_roots.items():
        rows = bars.where(F.col("file_type") == fmt).select(*CANDLE_COLUMNS)
        if isinstance(root, DayStore):
            root.replace(rows)
        else:
            write_days(rows, root, fmt)
    written = bars.where(F.col("file_type").isin(list(raw_roots))).select(*CANDLE_COLUMNS)
    written_days = written.select(*DAY_KEYS).distinct()
    empty = plan.select(*DAY_KEYS).join(failed, DAY_KEYS, "left_anti").join(written_days, DAY_KEYS, "left_anti")
    alerts = day_completeness(written).where(F.coalesce(F.col("ratio") < COMPLETE_RATIO, F.lit(True)))
    if report_root is not None:
        write_report(report_root, failed=failed, empty=empty, alerts=alerts)
    return BackfillResult(written, failed, empty, alerts)


def finished_days(spark: SparkSession, raw_roots: dict[str, str]) -> DataFrame:
    """Days of the raw tables that hold all their bars. Only rows are counted; no column is read."""
    counts = [day_completeness(read_days(spark, root, CANDLE_SCHEMA, fmt)) for fmt, root in raw_roots.items()]
    return reduce(DataFrame.unionByName, counts).where(F.col("ratio") >= COMPLETE_RATIO).select(*DAY_KEYS).distinct()


# --------------------------------------------------------------------------
# Paged scan


Fetch = Callable[[str, str, int, int, int, int], tuple]
"""``fetch(symbol, interval, start_ms, end_ms, limit, attempt) -> (http_status, body)``.

``http_status`` is None on a timeout. Attempts are numbered from 1."""


def scan_day(fetch: Fetch, symbol: str, interval: str, day_start: int, step: int,
             limit: int = 1000, retries: int = MAX_ATTEMPTS, pause: float = 0.0) -> tuple[list, str]:
    """Page through one day; return the attempt rows and how the scan ended.

    Each request asks for up to ``limit`` bars from the cursor to the day's last
    millisecond (inclusive). A request gets ``retries`` attempts; the cursor
    then moves to the last open_time + ``step``. The scan stops on an empty
    page, a page that does not advance, the end of the day, or a request that
    failed every attempt (outcome ``failed``).
    """
    end = day_start + DAY_MS - 1
    cursor, page_no, rows = day_start, 1, []
    while cursor <= end:
        status, body = None, None
        for attempt in range(1, retries + 1):
            status, body = fetch(symbol, interval, cursor, end, limit, attempt)
            rows.append((page_no, attempt, cursor, end, limit, status, body))
            if status == 200:
                break
            if pause:
                time.sleep(pause)
        if status != 200:
            return rows, "failed"
        bars = json.loads(body) if body is not None else []
        if not bars:
            return rows, "empty" if page_no == 1 else "complete"
        last = int(bars[-1][0])
        if last + step <= cursor:
            return rows, "stalled"
        cursor = last + step
        page_no += 1
    return rows, "complete"


SCAN_LOG_SCHEMA = (
    "symbol string, bar_interval string, day date, page_no int, attempt int, start_ms bigint, "
    "end_ms bigint, page_limit int, http_status int, body string, outcome string, fetched_at timestamp"
)
_LOG_COLUMNS = [c.split()[0] for c in SCAN_LOG_SCHEMA.split(", ")]


def http_fetch(url_template: str, timeout: float = 15.0) -> Fetch:
    """A fetch over HTTP GET. ``url_template`` holds ``{symbol}``, ``{interval}``, ``{start}``,
    ``{end}`` and ``{limit}``; a timeout or connection error gives status None."""
    import urllib.error
    import urllib.request

    def fetch(symbol, interval, start_ms, end_ms, limit, attempt):
        url = url_template.format(symbol=symbol, interval=interval, start=start_ms, end=end_ms, limit=limit)
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None
    return fetch


def scan_history(plan: DataFrame, fetch: Fetch, partitions: int, pause: float = 0.0) -> DataFrame:
    """Run the paged scan for every planned day on executors.

    ``partitions`` bounds how many requests run at once across the cluster.
    The result is an attempt log in the landed-pages layout (with ``page_id``
    and ``fetched_at``) plus ``outcome``, ready for ``run_backfill``.
    """
    from candela.functions.intervals import parse_interval

    def run(batches):
        for pdf in batches:
            for r in pdf.itertuples(index=False):  # yields each day, so memory holds one day's pages
                step = parse_interval(r.bar_interval)[1] * 1000
                rows, outcome = scan_day(fetch, r.symbol, r.bar_interval, int(r.start_ms), step,
                                         int(r.page_limit), MAX_ATTEMPTS, pause)
                stamp = pd.Timestamp.now(tz="UTC").tz_localize(None)
                yield pd.DataFrame([(r.symbol, r.bar_interval, r.day, *row, outcome, stamp) for row in rows],
                                   columns=_LOG_COLUMNS)

    log = plan.select(*DAY_KEYS, "start_ms", "page_limit").repartition(partitions).mapInPandas(run, SCAN_LOG_SCHEMA)
    return log.withColumn("page_id", F.xxhash64(*DAY_KEYS, "page_no", "attempt"))


def replay_fetch(landed: pd.DataFrame) -> Fetch:
    """A fetch that answers from recorded responses of one day (for replays and tests)."""
    index = {(int(r.start_ms), int(r.attempt)): (None if pd.isna(r.http_status) else int(r.http_status), r.body)
             for r in landed.itertuples(index=False)}

    def fetch(symbol, interval, start_ms, end_ms, limit, attempt):
        return index.get((start_ms, attempt), (None, None))
    return fetch


def replay_scan(plan: DataFrame, pages: DataFrame) -> DataFrame:
    """Re-run the paged scan of every planned day against its recorded responses.

    Days are independent, so the landed responses are grouped by day and each
    day's scan runs in its own pandas group.
    """
    from candela.functions.intervals import parse_interval

    responses = target_responses(plan, pages).select(
        *DAY_KEYS, "start_ms", "attempt", "http_status", "body", "fetched_at")
    targets = plan.select(*DAY_KEYS, "start_ms", "page_limit")

    def run(day_rows: pd.DataFrame, landed: pd.DataFrame) -> pd.DataFrame:
        if day_rows.empty:
            return pd.DataFrame(columns=_LOG_COLUMNS)
        r = day_rows.iloc[0]
        if landed.empty:  # never asked for: one row that says so, without a request
            return pd.DataFrame([(r.symbol, r.bar_interval, r.day, *[None] * 7, "not_recorded", None)],
                                columns=_LOG_COLUMNS)
        step = parse_interval(r.bar_interval)[1] * 1000
        rows, outcome = scan_day(replay_fetch(landed), r.symbol, r.bar_interval, int(r.start_ms), step,
                                 int(r.page_limit))
        when = {(int(x.start_ms), int(x.attempt)): x.fetched_at for x in landed.itertuples(index=False)}
        return pd.DataFrame([(r.symbol, r.bar_interval, r.day, *row, outcome, when.get((row[2], row[1])))
                             for row in rows], columns=_LOG_COLUMNS)

    return targets.groupBy(*DAY_KEYS).cogroup(responses.groupBy(*DAY_KEYS)).applyInPandas(run, SCAN_LOG_SCHEMA)

