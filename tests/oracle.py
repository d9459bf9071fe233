"""Compare a Spark result with the reference SQL run in DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from cargoscope.plans import open_columns
from cargoscope.sources.tables import SCHEMAS

TABLES = tuple(SCHEMAS)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A comparable, hashable form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", round(f, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    return ("s", str(v))


def close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if a and a[0] == "n" and b[0] == "n":
            x, y = a[1], b[1]
            return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
        return all(close(x, y) for x, y in zip(a, b))
    return False


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark DataFrame equals the SQL result; returns the row count.

    Columns the SQL marks as open are only checked for presence.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = run_sql(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in open_columns(sql)]
    a = [tuple(norm(r[i]) for i in keep) for r in s_rows]
    b = [tuple(norm(r[i]) for i in keep) for r in d_rows]
    if not ordered:
        a.sort(key=repr)
        b.sort(key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert close(x, y), f"row {i} differs:\n spark {x}\n sql   {y}"
    return len(a)
