"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def register_tables(con: duckdb.DuckDBPyConnection, data_dir: str) -> None:
    for name in ("raw_entities", "entity_feed", "load_history", "landing_files"):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty string when the multisets are equal, else a short description."""
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    if ls == rs:
        return ""
    from collections import Counter
    lc, rc = Counter(ls), Counter(rs)
    only_l = list((lc - rc).elements())[:limit]
    only_r = list((rc - lc).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows\nonly spark: {only_l}\nonly reference: {only_r}"


def parses(df) -> int:
    """How often the plan of ``df`` parses JSON text."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")
