"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_TABLES = ["raw_matches", "raw_players", "raw_teams", "raw_deliveries", "ingestion_metadata", "landing_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, con, sql, name=""):
    expected_cols = [d[0] for d in con.execute(sql).description]
    got_cols = spark_df.columns
    assert got_cols == expected_cols, f"{name}: columns {got_cols} != {expected_cols}"
    want = normalized(con.execute(sql).fetchall())
    got = normalized([tuple(r) for r in spark_df.collect()])
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{name}: {a} != {b}"
