"""Order-insensitive comparison of a Spark result with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["uploads", "log_rows", "prefix_cuts", "interventions", "path_choices"]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, (int,)):
        return float(v) if abs(v) < 2**53 else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, float):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6):
    """Rows as sortable tuples; floats are rounded coarsely only to fix the order."""
    return sorted(rows, key=lambda r: repr(tuple(_norm(v, digits) for v in r)))


def _close(x, y, rel: float) -> bool:
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    x, y = _norm(x, 17), _norm(y, 17)
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9):
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s_rows = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(s_rows), normalise(d_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs DuckDB {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
