"""Compare a Spark result with DuckDB running the reference SQL over the same files."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

from liftkit.plans.reference_sql import reference_sql
from liftkit.sources.schemas import SCHEMAS
from liftkit.sources.tables import table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql.rstrip().rstrip(";")).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x) is True) else x) for x in rec))
    return out


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False, rel_tol: float = 1e-9):
    """The Spark result equals DuckDB's as a multiset (or sequence) of rows."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    expected_df = duck_frame(data_dir, sql)
    assert list(expected_df.columns) == columns, (list(expected_df.columns), columns)
    want = rows_of(expected_df, columns)
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = []
    for g, w in zip(got, want):
        if g != w and not _close(g, w, rel_tol):
            mismatches.append((g, w))
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"


def _close(a, b, rel_tol):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y, rel_tol):
                return False
        elif x != y:
            return False
    return True
