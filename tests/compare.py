"""Compare a Spark query's rows with its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from fieldtally.sql import reference_sql
from fieldtally.sources.tables import INPUT_TABLES


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def duckdb_rows(root: str, name: str, columns: list[str]):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(reference_sql(name))
    cols = rel.columns
    rows = rel.fetchall()
    idx = [cols.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(spark_df, root: str, name: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (as multisets); else a short report."""
    a = Counter(spark_rows(spark_df))
    b = Counter(duckdb_rows(root, name, spark_df.columns))
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"{name}: spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
            f"  only in spark: {only_a}\n  only in reference: {only_b}")
