"""Shared fixtures: one local Spark session and DuckDB views over the archive tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from surveyweave.session import local_session
from surveyweave.tables import SCHEMAS


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="surveyweave-tests")


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected:
        return
    missing = list((expected - actual).items())[:5]
    extra = list((actual - expected).items())[:5]
    raise AssertionError(
        f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected; "
        f"missing {missing}; unexpected {extra}"
    )
