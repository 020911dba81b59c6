import os
import tempfile

import pytest

TABLES = ["candles", "kline_frames", "history_pages", "stored_files", "watchlist", "feature_specs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from candela.session import build_session

    spark = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="candela-tests-"),
    })
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
