"""Typed ingest of raw feeds into bronze tables.

Each ingest reads with the declared schema, normalises codes and keys,
collapses repeated deliveries and writes Parquet partitioned by a month or
day column with dynamic partition overwrite, so rerunning the same input
replaces the same partitions and leaves the table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (blank_to_null, decode_yyyymmdd, digits_only, int_before_dot, lit_ts,
                                          parse_text_date, title_case)
from ledgerlake.operators.dedup import distinct_by, latest_version
from ledgerlake.operators.lookups import lookup_code, normalise_code_maps
from ledgerlake.sources.schemas import SALES_SNAPSHOT
from ledgerlake.sources.tables import read_bronze, write_partitioned


def ingest_bank_txns(bank: DataFrame) -> DataFrame:
    """One row per booking with typed amount, indicator and ingest month."""
    b = distinct_by(bank, "booking_id", ["bookg_dt_tm_gmt", "bookg_amt", "bookg_amt_nmrc", "bookg_cdt_dbt_ind",
                                          "acct_ccy", "ctpty_nm", "ingested_at"])
    ccy = F.upper(F.trim("acct_ccy"))
    amount = F.coalesce(F.col("bookg_amt"), F.when(ccy == "VND", F.col("bookg_amt_nmrc").cast("double"))
                        .otherwise(F.col("bookg_amt_nmrc") / 100.0))
    ind = F.upper(F.trim("bookg_cdt_dbt_ind"))
    indicator = F.when(ind.isin("CRDT", "C"), "CRDT").when(ind.isin("DBIT", "D"), "DBIT")
    return b.select("booking_id", F.col("bookg_dt_tm_gmt").alias("booked_at"), amount.alias("amount"),
                    indicator.alias("indicator"), ccy.alias("currency"),
                    blank_to_null("ctpty_nm").alias("counterparty"), "ingested_at",
                    F.date_format("bookg_dt_tm_gmt", "yyyyMM").alias("ingested_year_month"))


def ingest_shop_orders(orders: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Newest delivery per order with normalised codes, phone and e-mail."""
    maps = normalise_code_maps(code_maps)
    cols = ["order_id", "customer_id", "customer_email", "customer_phone", "order_date", "order_status",
            "order_amount", "payment_method", "payment_status", "payment_date", "carrier", "shipping_country",
            "ingested_at"]
    o = orders.select(*cols, int_before_dot("order_id").alias("order_no"))
    o = latest_version(o, "order_no", ["ingested_at"])
    o = lookup_code(o, maps, "payment_method", "payment_method", "payment_method_code", default="OTHER")
    o = lookup_code(o, maps, "carrier", "carrier", "carrier_code", default="OTHER")
    return o.select(
        "order_no", int_before_dot("customer_id").alias("customer_no"),
        F.lower(F.trim("customer_email")).alias("email"), digits_only("customer_phone").alias("phone"),
        "order_date", title_case("order_status").alias("order_status"), "order_amount", "payment_method_code",
        title_case("payment_status").alias("payment_status"), "payment_date", "carrier_code",
        blank_to_null("shipping_country").alias("country"), "ingested_at")


def ingest_ar_invoices(raw: DataFrame) -> DataFrame:
    """Decoded dates and typed ids; rows whose dates do not decode are flagged, not dropped."""
    r = distinct_by(raw, "doc_id", ["cust_number", "name_customer", "posting_date", "baseline_create_date",
                                    "due_in_date", "clear_date", "invoice_currency", "total_open_amount",
                                    "cust_payment_terms", "is_open"])
    due = decode_yyyymmdd("due_in_date")
    posting = parse_text_date("posting_date")
    bad = ((F.col("due_in_date").isNotNull() & due.isNull())
           | (F.col("posting_date").isNotNull() & posting.isNull()))
    return r.select(
        F.col("doc_id").cast("bigint").alias("invoice_no"), F.trim("cust_number").alias("customer_code"),
        F.trim("name_customer").alias("customer_name"), posting.alias("posting_date"),
        decode_yyyymmdd("baseline_create_date").alias("baseline_date"), due.alias("due_date"),
        parse_text_date("clear_date").alias("clear_date"), F.upper(F.trim("invoice_currency")).alias("currency"),
        F.col("total_open_amount").alias("amount"), F.trim("cust_payment_terms").alias("terms"),
        (F.col("is_open") == 1).alias("is_open"), bad.alias("bad_date"))


def bad_date_count(ingested: DataFrame) -> DataFrame:
    return ingested.agg(F.count(F.when(F.col("bad_date"), 1)).alias("bad_date_rows"))


def combine_sales_snapshots(spark, paths, schema=SALES_SNAPSHOT) -> DataFrame:
    """Every row of one or many same-layout snapshot files, plus the snapshot month."""
    df = read_bronze(spark, paths, schema)
    return df.withColumn("snapshot_month", F.date_format("snapshot_date", "yyyyMM"))


APP_TABLES = ["app_invoices", "app_payments", "payment_allocations", "ap_bills"]


def extract_window(df: DataFrame, start, end, ts_col: str = "updated_at") -> DataFrame:
    """Rows changed in the half-open window [start, end)."""
    return df.where((F.col(ts_col) >= lit_ts(start)) & (F.col(ts_col) < lit_ts(end)))


def default_window(end=dt.datetime(2025, 1, 1), start=None, first_run_days: int = 7):
    end = end if isinstance(end, dt.datetime) else dt.datetime.fromisoformat(str(end))
    if start is None:
        start = end - dt.timedelta(days=first_run_days)
    return start if isinstance(start, dt.datetime) else dt.datetime.fromisoformat(str(start)), end


def land_bronze(df: DataFrame, path: str, partition_col: str) -> str:
    """Write a bronze table; only partitions present in ``df`` are replaced."""
    return write_partitioned(df, path, partition_col)
