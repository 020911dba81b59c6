"""Day-replacing sinks and the streaming upsert, on rows and frames built here."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candela.operators.clean import clean_series
from candela.schema import CANDLE_COLUMNS, CANDLE_SCHEMA
from candela.sources.sinks import read_days, write_days
from candela.streaming.ingest import closed_candle_stream, frame_stream, read_emitted
from candela.streaming.upsert import DayUpsert, initialize_raw_table, start_upsert, touched_rows

DAY = 1_704_067_200_000  # 2024-01-01 00:00 UTC
HOUR = 3_600_000


def candle(symbol, t, close, day=None):
    import datetime as dt
    d = day or dt.date(1970, 1, 1) + dt.timedelta(days=t // 86_400_000)
    return (t, close, close, close, close, 1.0, t + HOUR - 1, close, 1, 0.5, 0.5 * close, 0, symbol, "1h", d)


def test_write_replaces_only_written_days_and_empty_write_removes_nothing(spark):
    root = tempfile.mkdtemp(prefix="sink-test-")
    first = spark.createDataFrame([candle("AAA", DAY + i * HOUR * 12, 10.0 + i) for i in range(4)], CANDLE_SCHEMA)
    write_days(first, root)
    second = spark.createDataFrame([candle("AAA", DAY + 2 * HOUR * 12, 99.0)], CANDLE_SCHEMA)
    write_days(second, root)
    write_days(second.limit(0), root)
    back = {r.open_time: r.close for r in read_days(spark, root, CANDLE_SCHEMA).collect()}
    assert back == {DAY: 10.0, DAY + 12 * HOUR: 11.0, DAY + 24 * HOUR: 99.0}


def test_csv_round_trip_keeps_doubles_and_nulls(spark):
    root = tempfile.mkdtemp(prefix="sink-csv-")
    rows = [candle("AAA", DAY, 0.1 + 0.2), candle("AAA", DAY + HOUR, 1e-9)]
    rows[1] = rows[1][:5] + (None,) + rows[1][6:]
    df = spark.createDataFrame(rows, CANDLE_SCHEMA)
    write_days(df, root, "csv")
    back = sorted(read_days(spark, root, CANDLE_SCHEMA, "csv").select(*CANDLE_COLUMNS).collect())
    assert [tuple(r) for r in back] == sorted(tuple(r) for r in df.collect())
    header = open(next(os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".csv"))).readline()
    assert header.startswith("open_time,open,high")


def test_third_format_is_refused_before_writing(spark):
    root = os.path.join(tempfile.mkdtemp(), "t")
    with pytest.raises(ValueError):
        write_days(spark.createDataFrame([], CANDLE_SCHEMA), root, "json")
    assert not os.path.exists(root)


def frame_text(symbol, t, close, closed=True):
    k = {"t": t, "T": t + HOUR - 1, "s": symbol, "i": "1h", "o": str(close), "c": str(close), "h": str(close),
         "l": str(close), "v": "1.0", "n": 1, "x": closed, "q": str(close), "V": "0.5", "Q": "0.5", "B": "0"}
    return json.dumps({"e": "kline", "E": t + HOUR, "s": symbol, "k": k})


def land(spark, folder, frames):
    import datetime as dt
    rows = [(seq, text, dt.datetime(2024, 1, 9)) for seq, text in frames]
    spark.createDataFrame(rows, "ingest_seq long, value string, received_at timestamp").write.mode(
        "append").parquet(folder)


# Made-up frames: a repeat, a correction, a candle a week old, a bar at 23:00 and one at 00:00
# of the next day, an unclosed update, a message without k and a truncated message.
FRAMES = [
    (1, frame_text("AAA", DAY + 23 * HOUR, 10.0)),
    (2, frame_text("AAA", DAY + 24 * HOUR, 11.0)),
    (3, frame_text("AAA", DAY + 23 * HOUR, 10.0)),
    (4, frame_text("AAA", DAY + 24 * HOUR, 12.5)),
    (5, frame_text("AAA", DAY - 7 * 24 * HOUR, 7.0)),
    (6, frame_text("AAA", DAY + 25 * HOUR, 13.0, closed=False)),
    (7, json.dumps({"result": None, "id": 2})),
    (8, frame_text("AAA", DAY + 26 * HOUR, 14.0)[:40]),
]


def run_upsert(spark, batches, stored_rows):
    work = tempfile.mkdtemp(prefix="upsert-test-")
    initialize_raw_table(spark.createDataFrame(stored_rows, CANDLE_SCHEMA), f"{work}/raw")
    handler = DayUpsert(spark, f"{work}/raw", f"{work}/touched")
    for batch in batches:
        land(spark, f"{work}/landing", batch)
        start_upsert(frame_stream(spark, f"{work}/landing"), handler, f"{work}/ck").awaitTermination()
    return {(r.open_time, r.close, r.day.isoformat()) for r in
            touched_rows(spark, f"{work}/raw", f"{work}/touched").collect()}


STORED = [candle("aaa", DAY - 7 * 24 * HOUR, 1.0), candle("AAA", DAY - 7 * 24 * HOUR + HOUR, 2.0),
          candle("AAA", DAY + 22 * HOUR, 3.0), candle("AAA", DAY + 23 * HOUR, 4.0)]


def test_upsert_last_arrival_wins_routes_by_day_and_updates_old_days(spark):
    result = run_upsert(spark, [FRAMES], STORED)
    assert result == {
        (DAY - 7 * 24 * HOUR, 7.0, "2023-12-25"), (DAY - 7 * 24 * HOUR + HOUR, 2.0, "2023-12-25"),
        (DAY + 22 * HOUR, 3.0, "2024-01-01"), (DAY + 23 * HOUR, 10.0, "2024-01-01"),
        (DAY + 24 * HOUR, 12.5, "2024-01-02"),
    }


def test_upsert_does_not_depend_on_batch_split(spark):
    whole = run_upsert(spark, [FRAMES], STORED)
    split = run_upsert(spark, [FRAMES[3:5], FRAMES[:3], FRAMES[5:]], STORED)
    assert whole == split


def test_closed_candle_stream_sets_bad_frames_apart(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    land(spark, f"{work}/landing", FRAMES)
    q = closed_candle_stream(frame_stream(spark, f"{work}/landing"), f"{work}/out", f"{work}/ck")
    q.awaitTermination()
    assert sorted(r.ingest_seq for r in read_emitted(spark, f"{work}/out").collect()) == [1, 2, 3, 4, 5]
    bad = {r.ingest_seq: r.reason for r in read_emitted(spark, f"{work}/out", "quarantine").collect()}
    assert bad == {7: "no_kline", 8: "unparsable"}
    # A restart with no new frames emits nothing twice.
    closed_candle_stream(frame_stream(spark, f"{work}/landing"), f"{work}/out", f"{work}/ck").awaitTermination()
    assert read_emitted(spark, f"{work}/out").count() == 5


def test_clean_series_keeps_greatest_version(spark):
    rows = [candle("aaa ", DAY, 1.0), candle("AAA", DAY, 2.0), candle("AAA", DAY, 2.0)]
    rows[0] = rows[0][:4] + (None,) + rows[0][5:]
    out = clean_series(spark.createDataFrame(rows, CANDLE_SCHEMA)).collect()
    assert len(out) == 1 and out[0].close == 2.0 and out[0].symbol == "AAA"


def test_replaying_a_batch_changes_nothing(spark):
    import datetime as dt
    work = tempfile.mkdtemp(prefix="replay-test-")
    initialize_raw_table(spark.createDataFrame(STORED, CANDLE_SCHEMA), f"{work}/raw")
    handler = DayUpsert(spark, f"{work}/raw", f"{work}/touched")
    batch = spark.createDataFrame([(seq, text, dt.datetime(2024, 1, 9)) for seq, text in FRAMES],
                                  "ingest_seq long, value string, received_at timestamp")

    def state():
        return sorted(tuple(r) for r in touched_rows(spark, f"{work}/raw", f"{work}/touched").collect())

    handler(batch, 0)
    once = state()
    handler(batch, 0)
    assert state() == once


def test_inventory_of_a_written_table(spark):
    from candela.sources.files import table_inventory

    root = tempfile.mkdtemp(prefix="inventory-test-")
    rows = [candle("AAA", DAY + i * HOUR * 12, 10.0 + i) for i in range(4)] + [candle("B/B", DAY, 1.0)]
    write_days(spark.createDataFrame(rows, CANDLE_SCHEMA), root)
    inv = {(r.symbol, r.day.isoformat()): r for r in table_inventory(spark, root, "raw").collect()}
    assert set(inv) == {("AAA", "2024-01-01"), ("AAA", "2024-01-02"), ("B/B", "2024-01-01")}
    assert all(r.layer == "raw" and r.formats == "parquet" and r.size_bytes > 0 and r.n_files == 1
               for r in inv.values())
