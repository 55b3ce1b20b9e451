"""Compare a Spark result with reference SQL run in DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["accident_rows", "csv_lines", "source_files", "queue_messages", "run_log", "reject_log"]


def canonical(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x)) for k, x in v.items()))
    return str(v)


def duckdb_rows(sql: str, data_dir: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(canonical(r[i]) for i in idx) for r in rel.fetchall())


def spark_rows(df, columns: list[str]) -> Counter:
    return Counter(tuple(canonical(r[c]) for c in columns) for r in df.select(*columns).collect())


def assert_same(df, sql: str, data_dir: str, columns: list[str] | None = None):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duckdb_rows(sql, data_dir, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
