"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def sf(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("featurekiln-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="featurekiln-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str, sql: str, tables: list[str]):
    """Run ``sql`` in DuckDB with each table registered as a view of its Parquet file."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import numpy as np
    import pandas as pd

    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.floating):
        return None if np.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(pdf, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[list(columns)].itertuples(index=False, name=None)]


def assert_same_rows(actual_df, expected_pdf, key: list[str] | None = None, tol: float = 1e-9):
    """Compare a Spark result with an expected pandas frame as multisets of rows."""
    cols = actual_df.columns
    assert list(expected_pdf.columns) == cols, (list(expected_pdf.columns), cols)
    got = rows_of(actual_df.toPandas(), cols)
    want = rows_of(expected_pdf, cols)
    assert len(got) == len(want), (len(got), len(want))

    idx = [cols.index(k) for k in key] if key else range(len(cols))

    def sort_key(r):
        return tuple((r[i] is None, str(round(r[i], 6)) if isinstance(r[i], float) else str(r[i]))
                     for i in idx)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (c, g, w)
                elif float(a) != float(b):
                    assert abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b))), (c, g, w)
            else:
                assert a == b, (c, g, w)
