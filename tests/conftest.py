"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["order_lines", "people", "modes", "order_exports"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("ordermill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return str(data_root / "odd")


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, str):
        return str(list(v.tolist()))
    if isinstance(v, (list, tuple)):
        return str(list(v))
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return float(v)
    return str(v)


def _sort_key(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return (1, "")
    if isinstance(x, float):
        return (0, f"{x:.6e}")
    return (0, str(x))


def _prepared(df: pd.DataFrame, columns: list[str], floats: set[str]) -> pd.DataFrame:
    df = df.copy()
    df.columns = columns
    for c in columns:
        df[c] = df[c].astype(object).map(_norm)
        if c in floats:
            df[c] = df[c].map(lambda v: None if v is None else float(v)).astype(object)
    keys = [c for c in columns if c not in floats]
    order = keys + [c for c in columns if c in floats]
    return df.sort_values(order, key=lambda s: s.map(_sort_key)).reset_index(drop=True)


def _missing(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel_tol: float = 1e-6) -> None:
    """Equal as multisets; floats compared with a relative tolerance."""
    assert actual.shape == expected.shape, f"shape {actual.shape} != {expected.shape}"
    columns = list(actual.columns)
    floats = {c for i, c in enumerate(columns)
              if actual.iloc[:, i].dtype.kind == "f" or expected.iloc[:, i].dtype.kind == "f"}
    a = _prepared(actual, columns, floats)
    b = _prepared(expected, columns, floats)
    bad = []
    for i in range(len(a)):
        for c in columns:
            x, y = _missing(a.at[i, c]), _missing(b.at[i, c])
            if c in floats and x is not None and y is not None:
                if not math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-9):
                    bad.append((i, c, x, y))
            elif x != y:
                bad.append((i, c, x, y))
        if len(bad) > 5:
            break
    assert not bad, f"mismatches (row, column, actual, expected): {bad}"
