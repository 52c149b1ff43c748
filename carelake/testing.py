"""Helpers to compare a Spark result with a reference query run by DuckDB.

Used by the test suite; DuckDB is imported lazily so the library does not
depend on it.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("patients", "encounters", "conditions", "organizations", "payers", "export_lines")


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    """Run `sql` in DuckDB with each table of `tables_dir` registered as a view of its name."""
    import duckdb

    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
        except Exception:
            return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is None, str(type(v).__name__), v if not isinstance(v, float) else round(v, 4))
                 if v is not None else (True, "", "") for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b or str(a) == str(b)


def assert_same_rows(actual: DataFrame | pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     ignore: tuple[str, ...] = ()) -> None:
    """Equal as multisets of rows (column order as in `actual`), doubles within `rel`."""
    a = actual.toPandas() if isinstance(actual, DataFrame) else actual
    cols = [c for c in a.columns if c not in ignore]
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"reference lacks columns {missing}"
    ra = sorted(rows_of(a[cols]), key=_key)
    rb = sorted(rows_of(expected[cols]), key=_key)
    assert len(ra) == len(rb), f"row counts differ: {len(ra)} != {len(rb)}"
    for x, y in zip(ra, rb):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"row differs:\n  got      {x}\n  expected {y}"
