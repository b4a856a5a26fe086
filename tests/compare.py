"""Row-set comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

from cashcycle.sources import schemas


def duck_with_tables(root: str, names=None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    names = names or list(schemas.BUSINESS_TABLES) + ["change_requests", "legacy_payments"]
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{root}/{n}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        d = Decimal(str(v)) if isinstance(v, float) else Decimal(v)
        return format(d.normalize(), "f") if d != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_as_counter(rows, columns) -> Counter:
    return Counter(tuple(norm(r[c]) for c in columns) for r in rows)


def compare(spark_df, con, sql: str, limit_report: int = 5):
    """Return (ok, message) comparing the Spark frame with the SQL result as multisets."""
    cols = spark_df.columns
    got = rows_as_counter([r.asDict() for r in spark_df.collect()], cols)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in cols if c not in names]
    if missing:
        return False, f"reference lacks columns {missing}"
    want = rows_as_counter([dict(zip(names, r)) for r in rel.fetchall()], cols)
    if got == want:
        return True, ""
    extra = list((got - want).items())[:limit_report]
    lack = list((want - got).items())[:limit_report]
    return False, f"{sum((got - want).values())} extra, {sum((want - got).values())} missing; extra={extra} missing={lack}"
