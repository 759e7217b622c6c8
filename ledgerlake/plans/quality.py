"""Data-quality checks: counts, null rates, uniqueness, relationships,
formula rules, freshness, drift and profiles.  Every check is one
aggregate per table (a single scan) returning PASS/WARN/FAIL rows."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import lit_ts
from ledgerlake.plans import staging as st
from ledgerlake.plans.facts import bank_fact, payments, sales_lines
from ledgerlake.sources.tables import Lake

REPORT_KEYS = [("bank_txns", "booking_id"), ("shop_orders", "order_id"), ("sales_snapshot", "customer_id"),
               ("ar_invoices_raw", "invoice_id"), ("app_invoices", "org_id")]
INVOICE_STATUSES = ["draft", "posted", "partial", "paid", "cancelled", "overdue"]


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_report(lake: Lake, keys=REPORT_KEYS, min_rows: int = 1) -> DataFrame:
    rows = []
    for table, col in keys:
        rows.append(lake.table(table).agg(
            F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col(col).isNull(), 1)).alias("null_count")
        ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "row_count", "null_count"))
    r = _union(rows)
    r = r.withColumn("null_rate", F.try_divide(F.col("null_count").cast("double"), F.col("row_count").cast("double")))
    fail = (F.col("row_count") < min_rows) | (F.coalesce(F.col("null_rate"), F.lit(0.0)) > 0)
    return r.withColumn("status", F.when(fail, "FAIL").otherwise("PASS"))


def category_share(fact_bank: DataFrame, max_share: float = 0.80) -> DataFrame:
    g = fact_bank.groupBy("category").agg(F.count(F.lit(1)).alias("txn_count"))
    share = F.col("txn_count") / F.sum("txn_count").over(Window.partitionBy())
    g = g.withColumn("share", share)
    return g.withColumn("status", F.when(F.col("share") > max_share, "FAIL").otherwise("PASS"))


def row_variance(actual: DataFrame, expected: DataFrame | None, warn_pct: float = 5.0, crit_pct: float = 10.0) -> DataFrame:
    """``actual`` (model_name, actual_rows) against ``expected`` (model_name, expected_rows)."""
    if expected is None:
        expected = actual.select("model_name", F.col("actual_rows").alias("expected_rows"))
    j = actual.join(expected, "model_name", "left")
    var = F.round(F.lit(100.0) * F.abs(F.col("actual_rows") - F.col("expected_rows")) / F.col("expected_rows"), 2)
    j = j.withColumn("variance_pct", F.when(F.col("expected_rows") > 0, var))
    status = (F.when(F.col("expected_rows").isNull(), "NO_EXPECTATION").when(F.col("variance_pct") <= warn_pct, "PASS")
              .when(F.col("variance_pct") <= crit_pct, "WARN").otherwise("FAIL"))
    return j.select("model_name", F.col("expected_rows").cast("bigint").alias("expected_rows"), "actual_rows",
                    "variance_pct", status.alias("status"))


def expression_rules(lines: DataFrame, inv_cur: DataFrame) -> DataFrame:
    def rule(name, df, checked, failing):
        return df.agg(F.count(F.when(checked, 1)).alias("checked_rows"),
                      F.count(F.when(checked & failing, 1)).alias("failing_rows")).select(
            F.lit(name).alias("rule"), "checked_rows", "failing_rows")
    complete = F.col("gross_profit").isNotNull() & F.col("revenue").isNotNull() & F.col("cost").isNotNull()
    r = _union([
        rule("gross_profit = revenue - cost", lines, complete,
             F.abs(F.col("gross_profit") - (F.col("revenue") - F.col("cost"))) > 0.01),
        rule("paid <= total", inv_cur, F.lit(True), F.coalesce(F.col("paid_amount") > F.col("total_amount"), F.lit(False))),
        rule("due >= issue", inv_cur, F.lit(True), F.coalesce(F.col("due_date") < F.col("issue_date"), F.lit(False)))])
    return r.withColumn("status", F.when(F.col("failing_rows") == 0, "PASS").otherwise("FAIL"))


def duplicate_check(name: str, df: DataFrame, keys, tenant_col: str | None) -> DataFrame:
    """Key values seen more than once, rows beyond the first, and rows without a tenant."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    dup = per_key.agg(F.count(F.when(F.col("_n") > 1, 1)).alias("duplicate_keys"),
                      F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))
    if tenant_col:
        nt = df.agg(F.count(F.when(F.col(tenant_col).isNull(), 1)).alias("null_tenant_rows"))
    else:
        nt = df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("null_tenant_rows"))
    out = dup.crossJoin(nt).select(F.lit(name).alias("check_name"), "duplicate_keys", "duplicate_rows",
                                   "null_tenant_rows")
    ok = (F.col("duplicate_keys") == 0) & (F.coalesce(F.col("null_tenant_rows"), F.lit(0)) == 0)
    return out.withColumn("status", F.when(ok, "PASS").otherwise("FAIL"))


def unique_checks(lake: Lake) -> DataFrame:
    inv = lake.app_invoices
    return _union([
        duplicate_check("bank_txns.booking_id", lake.bank_txns, ["booking_id"], None),
        duplicate_check("shop_orders.order_id", lake.shop_orders, ["order_id"], None),
        duplicate_check("app_invoices.id_updated_at", inv, ["id", "updated_at"], "org_id"),
        duplicate_check("app_invoices_current.id", st.app_invoices_current(inv), ["id"], "org_id"),
        duplicate_check("payment_allocations.id_updated_at", lake.payment_allocations, ["id", "updated_at"], "org_id")])


def relationship_checks(alloc_cur: DataFrame, inv_cur: DataFrame, payments_raw: DataFrame, invoices_raw: DataFrame,
                        parties: DataFrame) -> DataFrame:
    pay_ids = payments_raw.select(F.col("id").alias("payment_id")).distinct()
    inv_ids = invoices_raw.select(F.col("id").alias("ar_invoice_id")).distinct()
    party_ids = parties.select(F.col("id").alias("customer_id")).distinct()
    a1 = alloc_cur.join(pay_ids, "payment_id", "left_anti").select(
        F.lit("alloc_payment").alias("check_name"), "id", F.col("payment_id").cast("string").alias("bad_value"))
    a2 = alloc_cur.where(F.col("ar_invoice_id").isNotNull()).join(inv_ids, "ar_invoice_id", "left_anti").select(
        F.lit("alloc_invoice").alias("check_name"), "id", F.col("ar_invoice_id").cast("string").alias("bad_value"))
    i1 = inv_cur.where(F.col("customer_id").isNotNull()).join(party_ids, "customer_id", "left_anti").select(
        F.lit("invoice_customer").alias("check_name"), "id", F.col("customer_id").cast("string").alias("bad_value"))
    i2 = inv_cur.where(~F.coalesce(F.col("status").isin(*INVOICE_STATUSES), F.lit(False))).select(
        F.lit("invoice_status").alias("check_name"), "id", F.col("status").alias("bad_value"))
    return _union([a1, a2, i1, i2])


#: Column that dates each source, and the days from which its age is a warning and critical.
SOURCES = {"bank_txns": ("ingested_at", 1, 2), "shop_orders": ("ingested_at", 1, 2), "app_invoices": ("updated_at", 1, 2), "api_payloads": ("fetched_at", 30, 30)}


def freshness(lake: Lake, as_of=None) -> DataFrame:
    """Whole days from each source's newest data to ``as_of``, by default the newest time of all sources.

    Data from after ``as_of`` doesn't count; a source without earlier data is critical.
    """
    def newest(until) -> DataFrame:
        return _union([lake.table(t).agg(F.max(F.when(F.col(c) <= until, F.col(c)) if until is not None else F.col(c)).alias("newest")).select(
            F.lit(t).alias("source"), "newest", F.lit(warn).alias("_warn"), F.lit(critical).alias("_critical")) for t, (c, warn, critical) in SOURCES.items()])

    if as_of is None:
        r = newest(None).withColumn("_as_of", F.max("newest").over(Window.partitionBy()))  # one row for each source
    else:
        r = newest(lit_ts(as_of)).withColumn("_as_of", lit_ts(as_of))
    age = F.floor((F.unix_micros("_as_of") - F.unix_micros("newest")) / F.lit(86_400_000_000)).cast("int")
    r = r.withColumn("age_days", age)
    status = (F.when(F.col("age_days").isNull() | (F.col("age_days") > F.col("_critical")), "CRITICAL")
              .when(F.col("age_days") > F.col("_warn"), "WARN").otherwise("OK"))
    return r.select("source", "newest", "age_days", status.alias("status"))


def kl_drift(pay: DataFrame, ref=("2023-01-01", "2024-01-01"), cur=("2024-01-01", "2025-01-01"),
             lo: float = 0.0, hi: float = 1e12) -> DataFrame:
    d = F.col("order_date")
    period = (F.when((d >= F.lit(ref[0]).cast("date")) & (d < F.lit(ref[1]).cast("date")), "ref")
              .when((d >= F.lit(cur[0]).cast("date")) & (d < F.lit(cur[1]).cast("date")), "cur"))
    p = pay.withColumn("_period", period).where(F.col("_period").isNotNull())
    counts = p.groupBy("method").agg(F.count(F.when(F.col("_period") == "cur", 1)).alias("c_cur"),
                                     F.count(F.when(F.col("_period") == "ref", 1)).alias("c_ref"))
    tot = Window.partitionBy()
    shares = counts.select("method", (F.col("c_cur") / F.sum("c_cur").over(tot)).alias("p"),
                           (F.col("c_ref") / F.sum("c_ref").over(tot)).alias("q"))
    kl = shares.agg(F.sum(F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("p") * F.ln(F.col("p") / F.col("q"))))
                    .alias("kl"),
                    F.count(F.when((F.col("p") > 0) != (F.col("q") > 0), 1)).alias("missing_methods"))
    mean = p.where((F.col("_period") == "cur") & F.col("is_successful")).agg(F.avg("amount_vnd").alias("mean_amount_vnd"))
    out = kl.crossJoin(mean)
    return out.withColumn("mean_in_range", F.col("mean_amount_vnd").between(lo, hi))


def feature_jump(pay: DataFrame, max_jump: float = 0.3) -> DataFrame:
    """Months where a customer's payment success rate moves by more than ``max_jump``.

    Rates are aggregated per (customer, month) first; the window then holds at
    most one row per month of a customer.
    """
    p = pay.where(F.col("customer_no").isNotNull() & F.col("order_date").isNotNull())
    m = p.groupBy("customer_no", F.trunc("order_date", "month").alias("month")).agg(
        (F.count(F.when(F.col("is_successful"), 1)) / F.count(F.lit(1))).alias("rate"))
    w = Window.partitionBy("customer_no").orderBy("month")
    m = m.withColumn("prev_rate", F.lag("rate").over(w)).withColumn("jump", F.col("rate") - F.col("prev_rate"))
    return m.where(F.abs("jump") > max_jump)


def table_profile(lake: Lake) -> DataFrame:
    specs = [("bank_txns", "bookg_dt_tm_gmt"), ("shop_orders", "order_date"), ("sales_snapshot", "snapshot_date"),
             ("app_invoices", "issue_date"), ("app_payments", "transaction_date")]
    out = []
    for t, c in specs:
        d = F.to_date(F.col(c))
        out.append(lake.table(t).agg(
            F.count(F.lit(1)).alias("row_count"), F.min(d).alias("min_date"), F.max(d).alias("max_date"),
            F.count_distinct(d).alias("distinct_days"), F.count(F.when(F.col(c).isNull(), 1)).alias("null_dates")
        ).select(F.lit(t).alias("table_name"), "row_count", "min_date", "max_date", "distinct_days", "null_dates"))
    return _union(out)


# ---------------------------------------------------------------- builders

def build_dq_report(spark, data_dir: str, min_rows: int = 1) -> DataFrame:
    return null_report(Lake(spark, data_dir), min_rows=min_rows)


def build_category_share(spark, data_dir: str) -> DataFrame:
    return category_share(bank_fact(Lake(spark, data_dir)))


def model_counts(spark, lake: Lake) -> DataFrame:
    maps = st.load_code_maps(lake.code_maps)
    parts = [("stg_bank_txns", st.stg_bank_txns(lake.bank_txns, lake.fx_rates)),
             ("stg_payments", st.stg_payments(lake.shop_orders, maps, lake.fx_rates)),
             ("stg_sales_lines", st.stg_sales_lines(lake.sales_snapshot, maps))]
    return _union([df.agg(F.count(F.lit(1)).alias("actual_rows")).select(F.lit(n).alias("model_name"), "actual_rows")
                   for n, df in parts])


def build_dq_row_variance(spark, data_dir: str, expected: dict | None = None) -> DataFrame:
    actual = model_counts(spark, Lake(spark, data_dir))
    exp = None
    if expected is not None:
        exp = spark.createDataFrame(list(expected.items()), "model_name string, expected_rows bigint")
    return row_variance(actual, exp)


def build_dq_expression(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return expression_rules(sales_lines(lake), st.app_invoices_current(lake.app_invoices))


def build_dq_unique(spark, data_dir: str) -> DataFrame:
    return unique_checks(Lake(spark, data_dir))


def build_dq_relationship(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return relationship_checks(st.allocations_current(lake.payment_allocations),
                               st.app_invoices_current(lake.app_invoices), lake.app_payments, lake.app_invoices,
                               lake.parties)


def build_dq_freshness(spark, data_dir: str, as_of=None) -> DataFrame:
    return freshness(Lake(spark, data_dir), as_of)


def build_dq_kl_drift(spark, data_dir: str) -> DataFrame:
    return kl_drift(payments(Lake(spark, data_dir)))


def build_dq_feature_jump(spark, data_dir: str) -> DataFrame:
    return feature_jump(payments(Lake(spark, data_dir)))


def build_table_profile(spark, data_dir: str) -> DataFrame:
    return table_profile(Lake(spark, data_dir))
