from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    # the folder holding sf0.001, sf0.01 and sf0.1
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tickvault-test-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{work}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{work}/checkpoints")
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return f"{v:.9g}"
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(table):
    cols = table.column_names
    return cols, sorted((tuple(norm(r[c]) for c in cols) for r in table.to_pylist()), key=repr)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def assert_same(df, con, sql: str):
    got_cols, got = rows_of(df.toArrow())
    want_cols, want = rows_of(con.sql(sql).to_arrow_table())
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
