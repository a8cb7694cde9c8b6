"""Shared fixtures: one local Spark session, DuckDB views over the test tables,
and a comparison of Spark results with reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row

from lakeward.session import build_session

# Folder holding sf0.001, sf0.01, sf0.1 and odd; set for every test process.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="lakeward-tests",
                            conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeward-tests-"))
    yield session


_DUCK: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    if folder not in _DUCK:
        con = duckdb.connect()
        con.sql("SET TimeZone = 'UTC'")
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _DUCK[folder] = con
    return _DUCK[folder]


def _canon(value):
    if isinstance(value, Row):
        return tuple(_canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(_canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_canon(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def canonical_rows(rows) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_key)


def sql_rows(folder: str, sql: str) -> list[tuple]:
    return canonical_rows(duck(folder).sql(sql).fetchall())


def assert_same_rows(spark_df, folder: str, sql: str, columns: list[str] | None = None):
    """The Spark result and the SQL result hold the same rows (as multisets)."""
    rel = duck(folder).sql(sql)
    names = columns or rel.columns
    got = canonical_rows(spark_df.select(*names).collect())
    want = canonical_rows(rel.fetchall()) if columns is None else sql_rows(
        folder, f"SELECT {', '.join(chr(34) + c + chr(34) for c in names)} FROM ({sql})")
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
