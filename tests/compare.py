"""Helpers to compare a Spark result with a DuckDB reference result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ["sales_snapshot", "shop_orders", "bank_txns", "ar_invoices_raw", "app_invoices", "ap_bills", "app_payments",
          "payment_allocations", "parties", "fx_rates", "code_maps", "api_payloads"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, con, sql, columns=None, rel=1e-6):
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.select(*columns).collect()], columns)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    ref_rows = rows_of([dict(zip(names, r)) for r in cur.fetchall()], columns)
    assert len(got) == len(ref_rows), f"row count {len(got)} != reference {len(ref_rows)}"
    for g, r in zip(got, ref_rows):
        for c, x, y in zip(columns, g, r):
            assert close(x, y, rel=rel), f"column {c}: {x!r} != {y!r}\nrow {g}\nref {r}"
