"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB comparison."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["water_readings", "gauge_checks", "level_rules", "sensor_registry", "sensor_lines", "text_lines",
          "traffic_records", "visit_log", "wave_frames", "product_ratings", "score_sheets", "surge_readings",
          "topic_log"]


def data_dir(scale: str) -> str:
    """Folder of one scale (for example 'sf0.01') under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tidewater-test-")
    s = (SparkSession.builder.master("local[4]")
         .appName("tidewater-tests")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
         .config("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.conf.set("spark.tidewater.jobFolder", os.path.join(scratch, "checkpoints"))
    # One file per micro-batch, so that streams go on over several of them.
    s.conf.set("spark.tidewater.bytesPerTrigger", "1")
    yield s


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return data_dir("sf0.01")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and hasattr(v, "astimezone") and v.tzinfo is not None:
        import datetime as _dt
        v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(((k, _norm(x)) for k, x in v.items()), key=lambda kv: str(kv[0])))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(t: tuple):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{label}: first difference {a} != {b}"


def _arrow_type(dt):
    import pyarrow as pa
    from pyspark.sql import types as T
    return {
        T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(), T.DoubleType: pa.float64(),
        T.BinaryType: pa.binary(), T.TimestampType: pa.timestamp("us", tz="UTC"),
    }[type(dt)]


def write_table(folder: str, name: str, rows: list[tuple], file_name: str | None = None) -> str:
    """Write rows built by a test as ``<folder>/<name>.parquet`` with the table's declared schema."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tidewater.sources.tables import SCHEMAS
    fields = SCHEMAS[name].fields
    schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in fields])
    cols = list(zip(*rows)) if rows else [[] for _ in fields]
    table = pa.table([pa.array(list(c), type=schema.field(i).type) for i, c in enumerate(cols)], schema=schema)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, file_name or f"{name}.parquet")
    pq.write_table(table, path)
    return path


@pytest.fixture
def tmp_tables(tmp_path):
    return str(tmp_path)
