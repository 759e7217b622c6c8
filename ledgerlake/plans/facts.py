"""Fact tables (gold): one row per business event with keys, measures and flags."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import as_date, date_key, lit_date, md5_text, pct, safe_div
from ledgerlake.plans import staging as st
from ledgerlake.session import new_work_path
from ledgerlake.sources.tables import Lake, write_partitioned

DEFAULT_AS_OF = dt.date(2025, 1, 1)
LARGE_TXN_VND = 100_000_000

# Keyword rules for bank counterparty text, tried in this order (first match
# wins), on lower-cased text without accent folding.  Inflow and outflow
# rules are separate; rent is listed before tax so 'thue mat bang' is rent.
RECEIVABLE_WORDS = ["customer", "khach", "kh ", "doanh thu", "ban hang", "thu tien", "thanh toan",
                    "cong ty", "payment", "invoice"]
OUTFLOW_RULES = [
    ("PAYABLE", ["supplier", "nha cung", "ncc", "mua hang", "nguyen lieu", "vat tu", "vendor", "purchase"]),
    ("PAYROLL", ["salary", "luong", "thuong", "nhan vien", "payroll", "wage"]),
    ("UTILITIES_RENT", ["dien", "nuoc", "thue mat bang", "rent", "utility"]),
    ("TAX_INSURANCE", ["thue", "tax", "bao hiem", "bhxh"]),
]


def _contains_any(text: F.Column, words) -> F.Column:
    """True when the text contains any of the words (one regex alternation, matched literally)."""
    pattern = "|".join(re.escape(w) for w in words)
    return F.coalesce(text.rlike(pattern), F.lit(False))


def classify_bank_text(direction, text) -> F.Column:
    """Category of a bank line from direction and counterparty keywords."""
    d = F.col(direction) if isinstance(direction, str) else direction
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    expr = F.when(d.isNull(), "UNCLASSIFIED")
    expr = expr.when((d == "in") & _contains_any(t, RECEIVABLE_WORDS), "RECEIVABLE")
    expr = expr.when(d == "in", "OTHER_INCOME")
    for label, words in OUTFLOW_RULES:
        expr = expr.when((d == "out") & _contains_any(t, words), label)
    return expr.when(d == "out", "OTHER_EXPENSE").otherwise("UNCLASSIFIED")


def persist_partitioned(spark, df: DataFrame, name: str, partition_expr: F.Column) -> DataFrame:
    """Write ``df`` partitioned by an extra text column and read it back.

    The partition column is dropped on read so the result keeps the
    frame's own columns and types.
    """
    path = new_work_path(spark, name)
    write_partitioned(df.withColumn("_part", partition_expr), path, "_part")
    return spark.read.parquet(path).select(*df.columns)


# ---------------------------------------------------------------- facts

def fact_bank_txn(stg_bank: DataFrame) -> DataFrame:
    """Inflow/outflow split, large flag and keyword category per booking."""
    mag = F.abs(F.col("amount_vnd"))
    is_in = F.col("direction") == "in"
    return stg_bank.select(
        "txn_id", "txn_date", date_key("txn_date").alias("date_key"),
        is_in.alias("is_inflow"),
        F.when(is_in, mag).otherwise(F.lit(0.0)).alias("inflow_vnd"),
        F.when(F.col("direction") == "out", mag).otherwise(F.lit(0.0)).alias("outflow_vnd"),
        "amount_vnd", (mag > LARGE_TXN_VND).alias("is_large"),
        classify_bank_text("direction", "counterparty_name").alias("category"),
        "counterparty_name", "txn_ts", "direction", "account_id")


FACT_BANK_COLUMNS = ["txn_id", "txn_date", "date_key", "is_inflow", "inflow_vnd", "outflow_vnd", "amount_vnd",
                     "is_large", "category", "counterparty_name"]


def fact_orders(lines: DataFrame) -> DataFrame:
    """Order-line fact from clean sales lines (``stg_sales_lines`` with ``_is_return``)."""
    cust = st.customer_number("customer_code")
    return lines.select(
        "line_key", date_key("month_date").alias("date_key"),
        F.md5(F.coalesce(cust.cast("string"), F.lit("UNKNOWN"))).alias("customer_key"),
        md5_text("product_code").alias("product_key"),
        "channel", "qty", "revenue", "cost", "gross_profit",
        F.when(F.col("revenue") != 0, pct("gross_profit", "revenue")).alias("margin_pct"),
        F.col("_is_return").alias("is_return"), "month_date")


FACT_ORDER_COLUMNS = ["line_key", "date_key", "customer_key", "product_key", "channel", "qty", "revenue", "cost",
                      "gross_profit", "margin_pct", "is_return"]


def fact_payments(pay: DataFrame) -> DataFrame:
    pay_day = F.coalesce("payment_date", "order_date")
    return pay.select(
        "payment_id", date_key(pay_day).alias("date_key"), "customer_no", "customer_email", "method",
        "status", "amount_vnd", "is_successful", (F.col("status") == "refunded").alias("is_refund"),
        F.datediff("payment_date", "order_date").alias("days_to_pay"),
        pay_day.alias("pay_date"), "payment_date", "order_date")


FACT_PAYMENT_COLUMNS = ["payment_id", "date_key", "customer_no", "customer_email", "method", "status",
                        "amount_vnd", "is_successful", "is_refund", "days_to_pay"]


def satisfaction_band(rating) -> F.Column:
    r = F.col(rating)
    return F.when(r >= 4, "GOOD").when(r == 3, "NEUTRAL").when(r <= 2, "POOR")


def fact_shipments(ship: DataFrame) -> DataFrame:
    delivered = F.col("delivery_status") == "delivered"
    return ship.select(
        "shipment_id", date_key("ship_date").alias("date_key"), "carrier", "service_level",
        "delivery_status", "transit_days",
        F.when(delivered, F.col("transit_days") <= F.col("promised_days")).alias("is_on_time"),
        satisfaction_band("rating").alias("satisfaction"))


def fact_ar_invoices(stg_ar: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """AR invoice fact as of a date: open/paid measures, status, overdue tier, value class."""
    a = lit_date(as_of_date(as_of))
    open_ = F.col("is_open")
    status = (F.when(~open_, "PAID").when(F.col("due_date") < a, "OVERDUE").otherwise("OPEN"))
    days_over = (F.when(status == "OVERDUE", F.datediff(a, F.col("due_date")))
                 .when(open_ & F.col("due_date").isNull(), F.lit(None)).otherwise(F.lit(0)))
    tier = (F.when(days_over.isNull(), F.lit(None))
            .when(days_over == 0, "CURRENT").when(days_over <= 30, "1-30")
            .when(days_over <= 60, "31-60").when(days_over <= 90, "61-90").otherwise("90+"))
    amt = F.col("amount_vnd")
    value_class = F.when(amt < 10_000_000, "LOW").when(amt < 100_000_000, "MEDIUM").when(amt.isNotNull(), "HIGH")
    return stg_ar.select(
        "invoice_id", "customer_code",
        F.when(open_, amt).otherwise(F.lit(0.0)).alias("open_vnd"),
        F.when(~open_, amt).otherwise(F.lit(0.0)).alias("paid_vnd"),
        status.alias("status"), days_over.cast("int").alias("days_overdue"), tier.alias("overdue_tier"),
        value_class.alias("value_class"),
        F.datediff("due_date", "posting_date").alias("days_to_due"), "days_to_clear",
        "posting_date", "due_date", "clear_date", "is_open", "amount_vnd")


FACT_AR_COLUMNS = ["invoice_id", "customer_code", "open_vnd", "paid_vnd", "status", "days_overdue", "overdue_tier",
                   "value_class", "days_to_due", "days_to_clear"]


def as_of_date(as_of) -> dt.date:
    return as_date(as_of)


def _zero_28() -> F.Column:
    return F.lit(0).cast("decimal(28,2)")


def fact_invoice_alloc(inv_cur: DataFrame, alloc_cur: DataFrame, pay_cur: DataFrame) -> DataFrame:
    """Invoice fact with allocations rolled up (aggregated before the join)."""
    a = alloc_cur.where(F.col("target") == "invoice").select("ar_invoice_id", "payment_id", "allocated_amount")
    a = a.join(pay_cur.select(F.col("id").alias("payment_id"), "transaction_date"), "payment_id", "left")
    roll = a.groupBy("ar_invoice_id").agg(F.sum("allocated_amount").alias("allocated"),
                                          F.max("transaction_date").alias("last_payment_date"))
    out = inv_cur.join(roll, inv_cur["id"] == roll["ar_invoice_id"], "left")
    allocated = F.coalesce(F.col("allocated"), _zero_28())
    total = F.col("total_amount")
    return out.select(
        "id", "org_id", "total_amount", allocated.alias("allocated"),
        (total - allocated).alias("unallocated"),
        F.when(total > 0, F.round(safe_div(allocated, total), 4)).alias("collection_rate"),
        "last_payment_date",
        F.when((total > 0) & (allocated >= total), F.datediff("last_payment_date", "issue_date"))
         .alias("days_to_collect"))


def fact_payment_alloc(pay_cur: DataFrame, alloc_cur: DataFrame) -> DataFrame:
    a = alloc_cur.where(F.col("target") != "invalid")
    roll = a.groupBy("payment_id").agg(F.sum("allocated_amount").alias("allocated"),
                                       F.count(F.lit(1)).alias("allocation_count"))
    out = pay_cur.join(roll, pay_cur["id"] == roll["payment_id"], "left")
    allocated = F.coalesce(F.col("allocated"), _zero_28())
    return out.select(
        "id", "org_id", "amount", allocated.alias("allocated"),
        (F.col("amount") - allocated).alias("unallocated"),
        F.round(safe_div(allocated, "amount"), 4).alias("allocation_rate"),
        F.coalesce(F.col("allocation_count"), F.lit(0)).cast("bigint").alias("allocation_count"),
        (allocated > F.col("amount")).alias("is_over_allocated"))


def fact_sales(lines: DataFrame) -> DataFrame:
    """Monthly totals per site and product (partial aggregation before the shuffle)."""
    return lines.groupBy("month_date", "site", "product_code").agg(
        F.sum("qty").alias("total_qty"), F.sum("revenue").alias("total_revenue"),
        F.sum("cost").alias("total_cost"), F.sum("gross_profit").alias("total_profit"),
        F.count(F.lit(1)).alias("line_count"))


def cash_ledger(inv_cur: DataFrame, bill_cur: DataFrame, pay_cur: DataFrame, org_id: int) -> DataFrame:
    """One typed list of a tenant's receivable invoices, payable bills and payments."""
    live = ~F.col("status").isin("draft", "cancelled")
    inv = inv_cur.where((F.col("org_id") == org_id) & live).select(
        F.lit("AR_INVOICE").alias("entry_type"), F.col("id").alias("entry_id"),
        F.col("issue_date").alias("entry_date"), F.lit("in").alias("direction"),
        F.col("total_amount").alias("amount"), F.col("invoice_no").alias("reference"))
    bills = bill_cur.where((F.col("org_id") == org_id) & live).select(
        F.lit("AP_BILL").alias("entry_type"), F.col("id").alias("entry_id"),
        F.col("issue_date").alias("entry_date"), F.lit("out").alias("direction"),
        F.col("total_amount").alias("amount"), F.col("bill_no").alias("reference"))
    pays = pay_cur.where(F.col("org_id") == org_id).select(
        F.lit("PAYMENT").alias("entry_type"), F.col("id").alias("entry_id"),
        F.col("transaction_date").alias("entry_date"), F.lit("in").alias("direction"),
        F.col("amount").alias("amount"), F.col("reference_code").alias("reference"))
    return inv.unionByName(bills).unionByName(pays)


# ---------------------------------------------------------------- builders

def bank_fact(lake: Lake) -> DataFrame:
    return fact_bank_txn(st.stg_bank_txns(lake.bank_txns, lake.fx_rates))


def sales_lines(lake: Lake) -> DataFrame:
    return st.stg_sales_lines(lake.sales_snapshot, st.load_code_maps(lake.code_maps))


def payments(lake: Lake, keep_extra=()) -> DataFrame:
    return st.stg_payments(lake.shop_orders, st.load_code_maps(lake.code_maps), lake.fx_rates, keep_extra)


def shipments(lake: Lake) -> DataFrame:
    return st.stg_shipments(lake.shop_orders, st.load_code_maps(lake.code_maps))


def ar_invoices(lake: Lake) -> DataFrame:
    return st.stg_ar_invoices(lake.ar_invoices_raw, lake.fx_rates)


def build_fact_bank_txn(spark, data_dir: str) -> DataFrame:
    return bank_fact(Lake(spark, data_dir)).select(*FACT_BANK_COLUMNS)


def build_fact_orders(spark, data_dir: str) -> DataFrame:
    fo = fact_orders(sales_lines(Lake(spark, data_dir)))
    stored = persist_partitioned(spark, fo, "fact_orders", F.date_format("month_date", "yyyyMM"))
    return stored.select(*FACT_ORDER_COLUMNS)


PARTITION_GRAIN = {"day": "yyyy-MM-dd", "month": "yyyyMM"}


def build_fact_payments(spark, data_dir: str, grain: str = "day") -> DataFrame:
    """Payment fact written partitioned by payment date.

    ``grain`` picks day or month folders.
    """
    fp = fact_payments(payments(Lake(spark, data_dir)))
    stored = persist_partitioned(spark, fp, "fact_payments", F.date_format("payment_date", PARTITION_GRAIN[grain]))
    return stored.select(*FACT_PAYMENT_COLUMNS)


def build_fact_shipments(spark, data_dir: str) -> DataFrame:
    return fact_shipments(shipments(Lake(spark, data_dir)))


def build_fact_ar_invoices(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return fact_ar_invoices(ar_invoices(Lake(spark, data_dir)), as_of).select(*FACT_AR_COLUMNS)


def build_fact_invoice_alloc(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return fact_invoice_alloc(st.app_invoices_current(lake.app_invoices),
                              st.allocations_current(lake.payment_allocations),
                              st.app_payments_current(lake.app_payments))


def build_fact_payment_alloc(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return fact_payment_alloc(st.app_payments_current(lake.app_payments),
                              st.allocations_current(lake.payment_allocations))


def build_fact_sales(spark, data_dir: str) -> DataFrame:
    fs = fact_sales(sales_lines(Lake(spark, data_dir)))
    return persist_partitioned(spark, fs, "fact_sales", F.date_format("month_date", "yyyyMM"))


def build_cash_ledger(spark, data_dir: str, org_id: int = 1) -> DataFrame:
    lake = Lake(spark, data_dir)
    return cash_ledger(st.app_invoices_current(lake.app_invoices), st.ap_bills_current(lake.ap_bills),
                       st.app_payments_current(lake.app_payments), org_id)
