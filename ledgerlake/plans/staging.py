"""Staging (silver) models: typed, cleaned, one row per business key.

Every function takes raw DataFrames and returns a DataFrame; the
``build_*`` functions read the raw tables of a data folder and call them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (blank_to_null, clamp_nonneg, decode_yyyymmdd, int_before_dot,
                                          month_start_from_yyyymm, parse_text_date,
                                          surrogate_key)
from ledgerlake.operators.dedup import asc_wins, distinct_by, latest_version, present
from ledgerlake.operators.lookups import (lookup_code, normalise_code_maps, with_latest_rate,
                                          with_rate_asof)
from ledgerlake.sources.tables import Lake

# Promised delivery days per carrier service level.
PROMISED_DAYS = {"express": 2, "standard": 4, "economy": 6}


def promised_days(level) -> F.Column:
    lv = F.col(level) if isinstance(level, str) else level
    expr = None
    for name, days in PROMISED_DAYS.items():
        expr = F.when(lv == name, F.lit(days)) if expr is None else expr.when(lv == name, F.lit(days))
    return expr.cast("int")


# ---------------------------------------------------------------- seeds

def load_code_maps(code_maps: DataFrame) -> DataFrame:
    """One lookup row per (map_name, normalised source code)."""
    return normalise_code_maps(code_maps)


# ---------------------------------------------------------------- bank

def bank_direction(ind) -> F.Column:
    """'in' for CRDT/C, 'out' for DBIT/D (any case, padded), else NULL."""
    i = F.upper(F.trim(F.col(ind) if isinstance(ind, str) else ind))
    return F.when(i.isin("CRDT", "C"), "in").when(i.isin("DBIT", "D"), "out")


def bank_amount(amt: str, minor: str, ccy_col) -> F.Column:
    """Amount in account currency; minor units are cents except for VND."""
    ccy = F.col(ccy_col) if isinstance(ccy_col, str) else ccy_col
    from_minor = F.when(ccy == "VND", F.col(minor).cast("double")).otherwise(F.col(minor) / 100.0)
    return F.coalesce(F.col(amt), from_minor)


def stg_bank_txns(bank: DataFrame, fx: DataFrame) -> DataFrame:
    """One row per booking with direction and signed VND amount (rate in force that day)."""
    b = distinct_by(bank, "booking_id", ["acct_id", "acct_ccy", "bookg_dt_tm_gmt", "bookg_amt", "bookg_amt_nmrc",
                                          "bookg_cdt_dbt_ind", "ctpty_nm"]).select(
        F.col("booking_id").alias("txn_id"),
        F.col("bookg_dt_tm_gmt").alias("txn_ts"),
        F.to_date("bookg_dt_tm_gmt").alias("txn_date"),
        F.col("acct_id").alias("account_id"),
        F.upper(F.trim("acct_ccy")).alias("currency"),
        bank_direction("bookg_cdt_dbt_ind").alias("direction"),
        "bookg_amt", "bookg_amt_nmrc",
        blank_to_null("ctpty_nm").alias("counterparty_name"))
    b = b.select("txn_id", "txn_ts", "txn_date", "account_id", "currency", "direction", "counterparty_name",
                 bank_amount("bookg_amt", "bookg_amt_nmrc", "currency").alias("amount"))
    b = with_rate_asof(b, fx, "currency", "txn_date", out="fx_rate")
    mag = F.abs(F.col("amount")) * F.col("fx_rate")
    signed = F.when(F.col("direction") == "in", mag).when(F.col("direction") == "out", -mag)
    return b.select("txn_id", "txn_ts", "txn_date", "account_id", "currency", "direction",
                    signed.alias("amount_vnd"), "counterparty_name")


# ---------------------------------------------------------------- sales

def clean_sales_snapshot(snapshot: DataFrame) -> DataFrame:
    """Typed snapshot lines, NULL or negative measures set to 0, line totals."""
    q = clamp_nonneg("sold_quantity", null_to_zero=True)
    c = clamp_nonneg("cost_price", null_to_zero=True)
    p = clamp_nonneg("net_price", null_to_zero=True)
    s = snapshot.select(
        "month", "week", "site", "branch_id",
        F.upper(F.trim("channel_id")).alias("channel_id"),
        F.trim("customer_id").alias("customer_id"),
        F.trim("product_id").alias("product_id"),
        "snapshot_date",
        q.cast("bigint").alias("sold_quantity"),
        c.cast("bigint").alias("cost_price"),
        p.cast("bigint").alias("net_price"))
    return s.select("*",
                    (F.col("sold_quantity") * F.col("cost_price")).alias("total_cost"),
                    (F.col("sold_quantity") * F.col("net_price")).alias("total_revenue")
                    ).withColumn("gross_profit", F.col("total_revenue") - F.col("total_cost"))


def stg_sales_lines(snapshot: DataFrame, maps: DataFrame) -> DataFrame:
    """Clean sales lines: month date, line key, negative clamp, channel, revenue/cost/profit.

    ``maps`` is the normalised code map (``load_code_maps``).
    """
    s = snapshot.select(
        surrogate_key("month", "site", "branch_id", "customer_id", "product_id", "week").alias("line_key"),
        month_start_from_yyyymm("month").alias("month_date"),
        "site", "branch_id",
        F.trim("customer_id").alias("customer_code"),
        F.trim("product_id").alias("product_code"),
        "channel_id",
        clamp_nonneg("sold_quantity").cast("bigint").alias("qty"),
        clamp_nonneg("net_price").cast("bigint").alias("unit_price"),
        clamp_nonneg("cost_price").cast("bigint").alias("unit_cost"),
        (F.col("sold_quantity") < 0).alias("_is_return"))
    s = lookup_code(s, maps, "channel", "channel_id", "channel", default="UNKNOWN")
    revenue = F.col("qty").cast("double") * F.col("unit_price")
    cost = F.col("qty").cast("double") * F.col("unit_cost")
    return s.select("line_key", "month_date", "site", "branch_id", "customer_code", "product_code",
                    "channel", "qty", "unit_price", "unit_cost", revenue.alias("revenue"),
                    cost.alias("cost"), (revenue - cost).alias("gross_profit"), "_is_return")


SALES_LINE_COLUMNS = ["line_key", "month_date", "site", "branch_id", "customer_code", "product_code",
                      "channel", "qty", "unit_price", "unit_cost", "revenue", "cost", "gross_profit"]


def customer_number(code) -> F.Column:
    """Integer customer number of a 9-digit code or numeric text with '.0'."""
    return int_before_dot(code)


# ---------------------------------------------------------------- legacy AR

def stg_ar_invoices(raw: DataFrame, fx: DataFrame) -> DataFrame:
    """Legacy invoices: decoded dates, newest rate per currency, VND amount rounded to units."""
    r = distinct_by(raw, "doc_id", ["cust_number", "name_customer", "posting_date", "due_in_date", "clear_date",
                                    "invoice_currency", "total_open_amount", "is_open"]).select(
        F.col("doc_id").cast("bigint").alias("invoice_id"),
        F.trim("cust_number").alias("customer_code"),
        F.trim("name_customer").alias("customer_name"),
        parse_text_date("posting_date").alias("posting_date"),
        decode_yyyymmdd("due_in_date").alias("due_date"),
        parse_text_date("clear_date").alias("clear_date"),
        F.upper(F.trim("invoice_currency")).alias("currency"),
        "total_open_amount",
        (F.col("is_open") == 1).alias("is_open"))
    r = with_latest_rate(r, fx, "currency", out="fx_rate")
    return r.select("invoice_id", "customer_code", "customer_name", "posting_date", "due_date",
                    "clear_date", "currency", "fx_rate",
                    F.round(F.col("total_open_amount") * F.col("fx_rate"), 0).alias("amount_vnd"),
                    "is_open",
                    F.datediff("clear_date", "posting_date").alias("days_to_clear"))


# ---------------------------------------------------------------- shop orders

# Source columns each order model reads; the newest delivery is chosen among these only,
# so the scan never reads the long free-text columns it does not use.
PAYMENT_SOURCE = ["order_id", "customer_id", "customer_email", "order_date", "payment_date", "payment_status",
                  "order_status", "order_amount", "payment_method", "shipping_country", "ingested_at"]
SHIPMENT_SOURCE = ["order_id", "customer_id", "order_status", "shipping_date", "delivery_date", "carrier", "ratings",
                   "ingested_at"]


def latest_orders(orders: DataFrame, cols=None) -> DataFrame:
    """Newest delivery of each order number (greatest ingested_at; equal times resolved on
    the projected columns, left to right, NULL lowest)."""
    o = orders if cols is None else orders.select(*cols)
    o = o.select("*", int_before_dot("order_id").alias("order_no"))
    return latest_version(o, "order_no", ["ingested_at"])


def effective_payment_status(payment_status, order_status) -> F.Column:
    ps = F.lower(F.trim(F.col(payment_status)))
    os_ = F.lower(F.trim(F.col(order_status)))
    fallback = (F.when(os_.isin("delivered", "shipped"), "paid")
                .when(os_.isin("cancelled", "returned"), "refunded").otherwise("pending"))
    return F.when(ps.isNull() | (ps == ""), fallback).otherwise(ps)


def stg_payments(orders: DataFrame, maps: DataFrame, fx: DataFrame, keep_extra=()) -> DataFrame:
    """One payment per order number from its newest delivery; VND amount, method code."""
    extra = [c for c in keep_extra if c not in PAYMENT_SOURCE]
    o = latest_orders(orders, PAYMENT_SOURCE + extra)
    base = ["order_no", "customer_id", "customer_email", "order_date", "payment_date", "payment_status",
            "order_status", "order_amount", "payment_method", "shipping_country"]
    o = o.select(*base, *[c for c in keep_extra if c not in base])
    o = lookup_code(o, maps, "country_currency", "shipping_country", "currency")
    o = lookup_code(o, maps, "payment_method", "payment_method", "method", default="other")
    o = with_rate_asof(o.select("*", F.to_date("order_date").alias("order_day")), fx, "currency", "order_day",
                       out="fx_rate")
    status = effective_payment_status("payment_status", "order_status")
    amount = F.col("order_amount") * F.col("fx_rate")
    out = o.select(
        F.col("order_no").alias("payment_id"),
        customer_number("customer_id").alias("customer_no"),
        F.lower(F.trim("customer_email")).alias("customer_email"),
        F.col("order_day").alias("order_date"),
        F.to_date("payment_date").alias("payment_date"),
        status.alias("status"), "currency", amount.alias("amount_vnd"), "method", *keep_extra)
    return out.withColumn("is_successful",
                          F.coalesce((F.col("status") == "paid") & (F.col("amount_vnd") > 0), F.lit(False)))


PAYMENT_COLUMNS = ["payment_id", "customer_no", "customer_email", "order_date", "payment_date", "status",
                   "currency", "amount_vnd", "method", "is_successful"]


def stg_shipments(orders: DataFrame, maps: DataFrame) -> DataFrame:
    """Shipments of orders whose newest delivery has a shipping date."""
    o = latest_orders(orders, SHIPMENT_SOURCE).where(F.col("shipping_date").isNotNull())
    o = lookup_code(o, maps, "carrier", "carrier", "carrier_code", "service_level",
                    default="OTHER", attribute_default="standard")
    os_ = F.lower(F.trim("order_status"))
    ship = F.to_date("shipping_date")
    dlv = F.to_date("delivery_date")
    transit = F.datediff(dlv, ship)
    out = o.select(
        F.col("order_no").alias("shipment_id"),
        customer_number("customer_id").alias("customer_no"),
        ship.alias("ship_date"), dlv.alias("delivery_date"),
        F.col("carrier_code").alias("carrier"), F.lower(F.col("service_level")).alias("service_level"),
        F.when(F.col("delivery_date").isNotNull(), "delivered")
         .when(os_.isin("cancelled", "returned"), "cancelled").otherwise("in_transit").alias("delivery_status"),
        transit.alias("transit_days"),
        F.col("ratings").alias("rating"))
    out = out.withColumn("promised_days", promised_days("service_level"))
    out = out.withColumn("is_late", F.col("transit_days") > F.col("promised_days"))
    return out.select("shipment_id", "customer_no", "ship_date", "delivery_date", "carrier", "service_level",
                      "promised_days", "delivery_status", "transit_days", "is_late", "rating")


# ---------------------------------------------------------------- application DB

def app_invoices_current(invoices: DataFrame) -> DataFrame:
    """Newest saved version of each application invoice, status normalised."""
    cols = ["id", "org_id", "invoice_no", "customer_id", "issue_date", "due_date", "total_amount", "paid_amount",
            "status", "updated_at"]
    cur = latest_version(invoices.select(*cols), "id", [
        "updated_at", "paid_amount", "status",
        present("org_id") & present("customer_id") & present("due_date")])
    return cur.select(
        "id", "org_id", "invoice_no", "customer_id", "issue_date", "due_date", "total_amount",
        "paid_amount", (F.col("total_amount") - F.coalesce(F.col("paid_amount"), F.lit(0))).alias("remaining"),
        F.lower(F.trim("status")).alias("status"), "updated_at")


APP_INVOICE_COLUMNS = ["id", "org_id", "invoice_no", "customer_id", "issue_date", "due_date", "total_amount",
                       "paid_amount", "remaining", "status", "updated_at"]


def ap_bills_current(bills: DataFrame) -> DataFrame:
    """Newest saved version of each bill (ties as for invoices), status normalised."""
    cols = ["id", "org_id", "bill_no", "supplier_id", "issue_date", "due_date", "total_amount", "paid_amount",
            "status", "updated_at"]
    cur = latest_version(bills.select(*cols), "id", [
        "updated_at", "paid_amount", "status",
        present("org_id") & present("supplier_id") & present("due_date")])
    return cur.select(
        "id", "org_id", "bill_no", "supplier_id", "issue_date", "due_date", "total_amount", "paid_amount",
        (F.col("total_amount") - F.coalesce(F.col("paid_amount"), F.lit(0))).alias("remaining"),
        F.lower(F.trim("status")).alias("status"), "updated_at")


def app_payments_current(payments: DataFrame) -> DataFrame:
    """Newest version of each application payment, kept only with a positive amount."""
    cols = ["id", "org_id", "account_id", "transaction_date", "amount", "payment_method", "reference_code",
            "updated_at"]
    cur = latest_version(payments.select(*cols), "id", ["updated_at", "amount", present("org_id")])
    return cur.where(F.col("amount") > 0).select(
        "id", "org_id", "account_id", "transaction_date", "amount",
        F.lower(F.trim("payment_method")).alias("method"), "reference_code", "updated_at")


def allocations_current(allocs: DataFrame) -> DataFrame:
    """Newest version of each allocation with a positive amount and its target kind."""
    cols = ["id", "org_id", "payment_id", "ar_invoice_id", "ap_bill_id", "allocated_amount", "updated_at"]
    cur = latest_version(allocs.select(*cols), "id", ["updated_at", "allocated_amount", asc_wins("payment_id")])
    inv, bill = F.col("ar_invoice_id").isNotNull(), F.col("ap_bill_id").isNotNull()
    target = F.when(inv & ~bill, "invoice").when(bill & ~inv, "bill").otherwise("invalid")
    return cur.where(F.col("allocated_amount") > 0).select(
        "id", "org_id", "payment_id", "ar_invoice_id", "ap_bill_id", "allocated_amount",
        target.alias("target"), "updated_at")


# ---------------------------------------------------------------- builders

def build_load_code_maps(spark, data_dir: str) -> DataFrame:
    return load_code_maps(Lake(spark, data_dir).code_maps)


def build_stg_bank_txns(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return stg_bank_txns(lake.bank_txns, lake.fx_rates)


def build_clean_sales_snapshot(spark, data_dir: str) -> DataFrame:
    return clean_sales_snapshot(Lake(spark, data_dir).sales_snapshot)


def build_stg_sales_lines(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return stg_sales_lines(lake.sales_snapshot, load_code_maps(lake.code_maps)).select(*SALES_LINE_COLUMNS)


def build_stg_ar_invoices(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return stg_ar_invoices(lake.ar_invoices_raw, lake.fx_rates)


def build_stg_payments(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return stg_payments(lake.shop_orders, load_code_maps(lake.code_maps), lake.fx_rates)


def build_stg_shipments(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return stg_shipments(lake.shop_orders, load_code_maps(lake.code_maps))


def build_app_invoices_current(spark, data_dir: str) -> DataFrame:
    return app_invoices_current(Lake(spark, data_dir).app_invoices).select(*APP_INVOICE_COLUMNS)


def build_app_payments_current(spark, data_dir: str) -> DataFrame:
    return app_payments_current(Lake(spark, data_dir).app_payments)


def build_allocations_current(spark, data_dir: str) -> DataFrame:
    return allocations_current(Lake(spark, data_dir).payment_allocations)
