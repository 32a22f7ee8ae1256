"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

from dinerlens.sources.tables import SITE_TABLES

TABLES = SITE_TABLES + ("customer", "orders", "supplier", "nation", "embeddings", "documents", "labels")


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        r = round(value, 6)
        if r == int(r) and abs(r) < 2**53:
            return int(r)
        return r
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None).isoformat() if value.tzinfo else value.isoformat()
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows(frame: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    sub = frame[columns].astype(object).where(frame[columns].notna(), None)
    for rec in sub.itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def compare(spark_df, sql: str, root: str) -> tuple[bool, str]:
    expected = duckdb_frame(sql, root)
    got = spark_df.select(*expected.columns).toPandas()
    a, b = rows(got, list(expected.columns)), rows(expected, list(expected.columns))
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    extra = list((a - b).items())[:3]
    missing = list((b - a).items())[:3]
    return False, f"spark {sum(a.values())} rows, sql {sum(b.values())}; extra {extra}; missing {missing}"
