"""Row comparison of Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

FEEDS = ("ledger", "profiles", "fund_yields", "interbank_rates", "holidays")


def duck_rows(data_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows]


def norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return [norm(x) for x in v]
    return v


def sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float, Decimal)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def same(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b
    if isinstance(a, (int, float, Decimal)) and isinstance(b, (int, float, Decimal)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, key: list[str] | None = None, rel=1e-9):
    columns = spark_df.columns
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(norm(v) for v in r) for r in duck_rows(data_dir, sql, columns)]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    kidx = [columns.index(k) for k in key] if key else list(range(len(columns)))
    got.sort(key=lambda r: sort_key([r[i] for i in kidx]))
    want.sort(key=lambda r: sort_key([r[i] for i in kidx]))
    for g, w in zip(got, want):
        for c, x, y in zip(columns, g, w):
            assert same(x, y, rel), f"{c}: {x!r} != {y!r} in row {g}"
