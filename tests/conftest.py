"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from hexlane.session import local_session

TABLES = (
    "ais_reports", "ais_reports_legacy", "landing_files", "file_registry", "ship_type_codes",
    "study_areas", "study_periods", "chart_features", "transit_rasters", "transit_pixels",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, shuffle_partitions=8, app="hexlane-tests", checkpoint_dir=tempfile.mkdtemp(prefix="hexlane-tests-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root()), "odd")
    return path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    """Comparable form: dates as ISO text, numbers as floats, arrays as tuples."""
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return None if math.isnan(f) else f  # pandas shows SQL nulls of numeric columns as NaN
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in pdf[cols].astype(object).itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, cols: list[str] | None = None, tol: float = 1e-9):
    """Order-insensitive equality with a relative tolerance on floats."""
    cols = cols or list(expected.columns)

    def key(r):
        return tuple("" if isinstance(x, float) else repr(x) for x in r) + tuple(round(x, 6) if isinstance(x, float) else 0 for x in r)

    a = sorted(rows_of(actual, cols), key=key)
    e = sorted(rows_of(expected, cols), key=key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (ra, re_)
            else:
                assert x == y, (ra, re_)
