"""Compare Spark results with DuckDB results of the reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "temperature_lines", "ratings", "department", "job_title", "employee",
    "employee_revisions", "ledger", "ledger_import", "device_messages",
    "registry_changes", "request_logs", "delivery_attempts",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    return ("s", str(v))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def assert_same(df, sql: str, root: str, rel_tol: float = 1e-9) -> None:
    """Assert the DataFrame and the SQL return the same columns and rows (as multisets)."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, root)
    assert scols == dcols, (scols, dcols)
    a = sorted((tuple(_norm(v) for v in r) for r in srows), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in drows), key=repr)
    assert len(a) == len(b), (len(a), len(b))
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel_tol)]
    assert not bad, bad[:5]


def _close(x, y, tol) -> bool:
    if x == y:
        return True
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        if len(x) == 2 and x[0] == "f" and y[0] == "f":
            return math.isclose(x[1], y[1], rel_tol=tol, abs_tol=1e-9)
        return all(_close(a, b, tol) for a, b in zip(x, y))
    return False
