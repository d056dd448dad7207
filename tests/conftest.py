import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["heart_records", "record_lines", "heart_messages", "scorer_models", "scorer_slots", "prediction_log"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[8]")
        .appName("vitalspark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(tables_dir, sql):
    return sorted((tuple(_norm(x) for x in r) for r in duck(tables_dir).sql(sql).fetchall()), key=repr)


def assert_same(df, tables_dir, sql):
    got, want = rows_of(df), sql_rows(tables_dir, sql)
    assert len(got) == len(want)
    assert got == want
