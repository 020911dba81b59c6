"""Decoding of landed history-API pages.

A page is one request attempt of the paged history API. On HTTP 200 its body
is a JSON array of 12-element arrays in candle field order, with values as
numbers or numeric strings. Decoding is strict: a 200 body of another shape
fails the job, because a silently skipped page would leave a hole that looks
like a complete day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.functions.days import day_start_ms
from candela.operators.clean import keep_last, normal_symbol
from candela.schema import CANDLE_COLUMNS, CANDLE_FIELDS, DAY_MS, LONG_FIELDS

PAGE = "rows array<array<string>>, end boolean"


def decode_pages(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of every HTTP-200 body, with ``page_id`` and ``position``.

    symbol, bar_interval and day come from the page. ``[]`` yields nothing;
    nothing is filtered or deduplicated. ``keep`` adds page columns.
    """
    keep = keep or []
    # A null body carries no rows; any non-null body must be an array of rows and nothing else. The
    # parser passes over what follows a value, so the body is parsed inside an object, whose last
    # field shows that it was read to its end. Only a body with a brace or a colon could close that
    # object or add fields to it, and numbers have neither.
    ok = pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    body = F.from_json(F.concat(F.lit('{"rows":'), F.col("body"), F.lit(',"end":true}')), PAGE)
    parsed = ok.select("*", F.inline(F.array(body)))
    strict = F.when(
        F.col("rows").isNull() | F.col("end").isNull() | F.col("body").rlike("[}:]"),
        F.raise_error(F.concat(F.lit("history page body is not an array of rows: page_id="),
                               F.col("page_id").cast("string"))),
    ).otherwise(F.col("rows"))
    exploded = parsed.select(
        "page_id", "symbol", "bar_interval", "day", *keep,
        F.posexplode(strict).alias("position", "__row"),
    )
    row = F.col("__row")
    checked = F.when(
        row.isNull() | (F.size(row) != 12),
        F.raise_error(F.concat(F.lit("history page row does not hold 12 values: page_id="),
                               F.col("page_id").cast("string"))),
    ).otherwise(row)
    fields = [
        checked[i].cast("bigint" if f in LONG_FIELDS else "double").alias(f)
        for i, f in enumerate(CANDLE_FIELDS)
    ]
    return exploded.select(
        "page_id", F.col("position").cast("int").alias("position"), *fields,
        "symbol", "bar_interval", "day", *keep,
    )


def in_page_day(decoded: DataFrame) -> DataFrame:
    """Rows whose open_time lies inside the requested UTC day (overshoot dropped)."""
    start = day_start_ms(F.col("day"))
    return decoded.where((F.col("open_time") >= start) & (F.col("open_time") < start + F.lit(DAY_MS)))


def page_dedupe(pages: DataFrame) -> DataFrame:
    """The rows a backfill stores: bars inside the requested day, one per bar.

    The latest ``fetched_at`` wins, then the highest ``page_no``, then the
    highest position; a stalled page that repeats bars adds no row.
    """
    decoded = in_page_day(decode_pages(pages, keep=["fetched_at", "page_no"]))
    best = keep_last(
        decoded.select(*CANDLE_COLUMNS, "page_id", "fetched_at", "page_no", "position"),
        ["symbol", "bar_interval", "open_time"], ["fetched_at", "page_no", "position"],
    )
    return best.select(*CANDLE_COLUMNS, "page_id")


def failed_requests(pages: DataFrame) -> DataFrame:
    """Requests (series, day, page_no) that never got HTTP 200 in five or more attempts."""
    by_request = pages.groupBy(
        normal_symbol(F.col("symbol")).alias("symbol"), "bar_interval", "day", "page_no"
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("__ok"),
        F.max_by(F.struct(F.col("http_status").alias("last_status"),
                          F.col("fetched_at").alias("last_fetched_at")), F.col("attempt")).alias("__last"),
    )
    return by_request.where(~F.col("__ok") & (F.col("attempts") >= 5)).select(
        "symbol", "bar_interval", "day", "page_no", "attempts",
        "__last.last_status", "__last.last_fetched_at",
    )


def failed_fetch_days(pages: DataFrame) -> DataFrame:
    """Days with a failed request: the first such page, its attempts and last response."""
    failed = failed_requests(pages)
    first = failed.groupBy("symbol", "bar_interval", "day").agg(
        F.min_by(F.struct("page_no", "attempts", "last_status", "last_fetched_at"), F.col("page_no")).alias("f")
    )
    return first.select(
        "symbol", "bar_interval", "day",
        F.col("f.page_no").alias("first_failed_page"), F.col("f.attempts").alias("attempts"),
        F.col("f.last_status").alias("last_status"), F.col("f.last_fetched_at").alias("last_fetched_at"),
    )
