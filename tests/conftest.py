"""Shared fixtures: a local Spark session with scratch warehouse and checkpoint
folders, the input tables folder, and DuckDB views over the same tables."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from stellate.schemas import INPUT_TABLES
from stellate.sources.tables import table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stellate-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stellate-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.stellate.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return str(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def same_rows(actual: list, expected: list) -> bool:
    a = sorted((tuple(normalize(v) for v in r) for r in actual), key=_sort_key)
    b = sorted((tuple(normalize(v) for v in r) for r in expected), key=_sort_key)
    return a == b


def first_difference(actual: list, expected: list) -> str:
    a = {tuple(normalize(v) for v in r) for r in actual}
    b = {tuple(normalize(v) for v in r) for r in expected}
    return f"only in job: {list(a - b)[:2]}; only in SQL: {list(b - a)[:2]}; sizes {len(actual)} vs {len(expected)}"
