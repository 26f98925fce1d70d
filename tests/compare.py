"""Row comparison of Spark results against DuckDB results."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, data_dir: str, tables=("chain_blocks", "chain_logs", "entity_registry")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows):
    return [tuple(norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, sql, data_dir, ordered=False, columns=None):
    cols, expected = duckdb_rows(sql, data_dir)
    got_df = spark_df.select(*(columns or cols))
    assert got_df.columns == list(columns or cols), (got_df.columns, cols)
    got = norm_rows(tuple(r) for r in got_df.collect())
    exp = norm_rows(expected)
    if columns:
        idx = [cols.index(c) for c in columns]
        exp = [tuple(r[i] for i in idx) for r in exp]
    if not ordered:
        got = sorted(got, key=sort_key)
        exp = sorted(exp, key=sort_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"\n got {g}\n exp {e}"
