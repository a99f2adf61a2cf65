"""Shared fixtures: a local SparkSession, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["metric_lookup", "org_lookup", "pressure_readings", "ed_visits", "ambulance_incidents",
          "api_responses", "forecast_scores", "holiday_calendar"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="surgeline-ckpt-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(ckpt)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _canon(cols: list[str], types: list[str]) -> str:
    out = []
    for c, t in zip(cols, types):
        if t.upper() in ("DOUBLE", "FLOAT") or t.upper().startswith("DECIMAL"):
            out.append(f'round(CAST("{c}" AS DOUBLE), 6) AS "{c}"')
        else:
            out.append(f'CAST("{c}" AS VARCHAR) AS "{c}"')
    return ", ".join(out)


def _close(ours: list[tuple], expected: list[tuple], tol: float = 1e-6) -> bool:
    """Rows left after exact comparison agree pairwise within ``tol`` (values that rounded to
    different sides of a rounding boundary)."""
    def key(r):
        return tuple((x is None, str(x)) for x in r if not isinstance(x, float))
    for a, b in zip(sorted(ours, key=key), sorted(expected, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                    return False
            elif x != y:
                return False
    return True


def assert_matches_sql(df, sql: str, base_dir: str) -> int:
    """Compare a Spark DataFrame with a DuckDB query over the same tables as multisets of rows
    (doubles rounded to 6 places). Spark writes its result to parquet; DuckDB compares both."""
    out = tempfile.mkdtemp(prefix="surgeline-result-")
    df.write.mode("overwrite").parquet(out)
    con = duck(base_dir)
    con.execute(f"CREATE TEMP TABLE exp AS {sql}")
    desc = con.execute("DESCRIBE exp").fetchall()
    cols, etypes = [r[0] for r in desc], [r[1] for r in desc]
    assert list(df.columns) == cols, (df.columns, cols)
    con.execute(f"CREATE TEMP TABLE got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    gtypes = [r[1] for r in con.execute("DESCRIBE got").fetchall()] if df.columns else []
    types = [e if e.upper() in ("DOUBLE", "FLOAT") else g for e, g in zip(etypes, gtypes)]
    a = f"SELECT {_canon(cols, types)} FROM got"
    b = f"SELECT {_canon(cols, types)} FROM exp"
    only_ours = con.execute(f"({a}) EXCEPT ALL ({b})").fetchall()
    only_expected = con.execute(f"({b}) EXCEPT ALL ({a})").fetchall()
    n = con.execute("SELECT count(*) FROM got").fetchone()[0]
    if only_ours and len(only_ours) == len(only_expected) and _close(only_ours, only_expected):
        return n
    assert not only_ours and not only_expected, (
        f"{len(only_ours)} rows only ours {only_ours[:3]}; {len(only_expected)} only expected {only_expected[:3]}")
    return n
