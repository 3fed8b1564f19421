"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "tallyspark" / "plans" / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    """Rows of a Spark result; a map becomes its entries sorted by key."""
    return [tuple(_norm_spark(v) for v in row) for row in df.collect()]


def _norm_spark(v):
    if isinstance(v, dict):
        return tuple((k, _norm_spark(x)) for k, x in sorted(v.items(), key=lambda kv: kv[0]))
    if hasattr(v, "asDict"):
        return tuple(_norm_spark(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_spark(x) for x in v)
    return _norm(v)


def _norm(v):
    """DuckDB values: a struct (dict) becomes its values in field order."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _shape(v):
    """Sort key where floats are coarsened so near-equal values sort together."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "%.6e" % v if math.isfinite(v) else str(v))
    if isinstance(v, tuple):
        return (2, tuple(_shape(x) for x in v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    return (4, repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    # Floats last so rows sort by their exact columns first.
    exact = tuple(_shape(x) for x in row if not isinstance(x, float))
    floats = tuple(_shape(x) for x in row if isinstance(x, float))
    return (exact, floats)


def same_rows(actual: list[tuple], expected: list[tuple]) -> tuple[bool, str]:
    if len(actual) != len(expected):
        return False, f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if not _close(x, y):
            return False, f"row {i}: {x!r} != {y!r}"
    return True, ""
