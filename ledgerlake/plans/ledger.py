"""Receivable/payable ledger reports of the application tenants.

Aging buckets, detailed aging reports, working-capital metrics, dashboard
summaries, listing screens and search.  Every report is tenant-scoped by an
``org_id`` column predicate; ``as_of`` is always a parameter, never the
clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import as_date, lit_date, pct, safe_div
from ledgerlake.plans import staging as st
from ledgerlake.plans.facts import DEFAULT_AS_OF
from ledgerlake.session import new_work_path
from ledgerlake.sources.tables import Lake

AGING_BUCKETS = ["not_due", "0-30", "31-60", "61-90", ">90"]
AR_OPEN_STATUSES = ["posted", "partial", "overdue"]
AP_OPEN_STATUSES = ["unpaid", "posted", "partial"]
INACTIVE_STATUSES = ["draft", "cancelled"]
DEFAULT_ORG = 1


def _zero(c: str) -> F.Column:
    """A measure as double with NULL (no rows) read as 0."""
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)


def _a(as_of):
    return lit_date(as_date(as_of))


def age_bucket(due, as_of) -> F.Column:
    """Bucket of an open document by days past due (NULL due date -> NULL)."""
    a = _a(as_of)
    days = F.datediff(a, F.col(due))
    return (F.when(F.col(due).isNull(), F.lit(None)).when(F.col(due) > a, "not_due")
            .when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise(">90"))


def invoice_aging_snapshot(inv_cur: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = _a(as_of)
    rows = inv_cur.where(~F.col("status").isin(*INACTIVE_STATUSES))
    diff = F.datediff(a, F.col("due_date"))
    days = F.when(F.col("due_date").isNull(), F.lit(None)).when(diff > 0, diff).otherwise(F.lit(0))
    rem = F.col("remaining")
    bucket = (F.when(rem <= 0, "paid").when(F.col("due_date").isNull(), "unknown")
              .when(F.col("due_date") > a, "not_due").when(days <= 30, "0-30").when(days <= 60, "31-60")
              .when(days <= 90, "61-90").otherwise(">90"))
    out = rows.select("id", "org_id", "customer_id", "due_date", "remaining", days.cast("int").alias("days_overdue"),
                      bucket.alias("bucket"))
    return out.select("*", ((rem > 0) & (F.col("days_overdue") > 0)).alias("is_overdue"),
                      ((F.col("days_overdue") > 60) & (rem > 0)).alias("is_high_risk"))


def _open_docs(cur: DataFrame, statuses, as_of) -> DataFrame:
    rows = cur.where(F.col("status").isin(*statuses) & (F.col("remaining") > 0)
                     & F.col("due_date").isNotNull())
    return rows.withColumn("bucket", age_bucket("due_date", as_of))


def _bucket_frame(spark) -> DataFrame:
    return spark.createDataFrame([(i, b) for i, b in enumerate(AGING_BUCKETS)], "bucket_order int, bucket string")


def aging_buckets(cur: DataFrame, statuses, as_of, count_name: str, org_id=None) -> DataFrame:
    """Five aging buckets (always present) with count, remaining amount and share of total.

    With ``org_id=None`` the buckets are computed for every tenant at once
    (rows keyed by ``org_id``).
    """
    docs = _open_docs(cur, statuses, as_of)
    keys = ["bucket"]
    if org_id is not None:
        docs = docs.where(F.col("org_id") == org_id)
    else:
        docs = docs.where(F.col("org_id").isNotNull())
        keys = ["org_id", "bucket"]
    agg = docs.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.sum("remaining").alias("amount"))
    if org_id is None:
        # every tenant gets all five buckets: one row per tenant expanded by the bucket list
        frame = docs.select("org_id").distinct().select(
            "org_id", F.posexplode(F.array(*[F.lit(b) for b in AGING_BUCKETS])).alias("bucket_order", "bucket"))
    else:
        frame = F.broadcast(_bucket_frame(cur.sparkSession))
    full = frame.join(agg, keys, "left")
    full = full.select(*(["org_id"] if org_id is None else []), "bucket", "bucket_order",
                       F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
                       F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    w = Window.partitionBy(*(["org_id"] if org_id is None else []))
    total = F.sum("amount").over(w)
    share = F.coalesce(pct("amount", total), F.lit(0.0))
    return full.withColumn("pct_of_total", share)


def aging_report(cur: DataFrame, parties: DataFrame, statuses, as_of, org_id: int, no_col: str,
                 party_col: str, name_out: str) -> DataFrame:
    a = _a(as_of)
    docs = _open_docs(cur, statuses, as_of).where(F.col("org_id") == org_id)
    names = parties.select(F.col("id").alias("_pid"), F.trim("name").alias(name_out))
    j = docs.join(names, docs[party_col] == names["_pid"], "left")
    return j.select("id", no_col, name_out, "issue_date", "due_date", "total_amount",
                    F.coalesce(F.col("paid_amount"), F.lit(0).cast("decimal(18,2)")).alias("paid_amount"),
                    "remaining", F.datediff(a, F.col("due_date")).alias("days_overdue"), "bucket")


def export_csv(spark, df: DataFrame, name: str) -> str:
    """Write a report as one CSV file with a header row; returns the folder."""
    path = new_work_path(spark, name)
    df.coalesce(1).write.option("header", "true").csv(path)
    return path


def dso_dpo_ccc(inv_cur: DataFrame, bill_cur: DataFrame, pay_cur: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = _a(as_of)
    win = (F.col("issue_date") >= F.date_sub(a, 30)) & (F.col("issue_date") < a)
    live = ~F.col("status").isin(*INACTIVE_STATUSES)
    inv = inv_cur.where(F.col("org_id").isNotNull()).groupBy("org_id").agg(
        F.sum(F.when(F.col("status").isin(*AR_OPEN_STATUSES), F.col("remaining"))).alias("open_ar"),
        F.sum(F.when(live & win, F.col("total_amount"))).alias("sales_30d"))
    bill = bill_cur.where(F.col("org_id").isNotNull()).groupBy("org_id").agg(
        F.sum(F.when(F.col("status").isin(*AP_OPEN_STATUSES), F.col("remaining"))).alias("open_ap"),
        F.sum(F.when(live & win, F.col("total_amount"))).alias("purchases_30d"))
    cash = pay_cur.where(F.col("org_id").isNotNull() & (F.col("transaction_date") <= a)).groupBy("org_id").agg(
        F.sum("amount").alias("cash"))
    j = inv.join(bill, "org_id", "full_outer").join(cash, "org_id", "full_outer")
    out = j.select("org_id", *[_zero(c) for c in ["open_ar", "sales_30d", "open_ap", "purchases_30d", "cash"]])
    out = out.withColumn("dso", F.round(safe_div("open_ar", "sales_30d") * 30, 2)).withColumn(
        "dpo", F.round(safe_div("open_ap", "purchases_30d") * 30, 2))
    return out.select("org_id", "open_ar", "sales_30d", "dso", "open_ap", "purchases_30d", "dpo",
                      (F.col("dso") - F.col("dpo")).alias("ccc"), "cash",
                      (F.col("cash") + F.col("open_ar") - F.col("open_ap")).alias("working_capital"))


def dashboard_summary(inv_cur, bill_cur, pay_cur, as_of=DEFAULT_AS_OF) -> DataFrame:
    m = dso_dpo_ccc(inv_cur, bill_cur, pay_cur, as_of)
    b = aging_buckets(inv_cur, AR_OPEN_STATUSES, as_of, "invoice_count")
    amt = F.col("amount").cast("double")
    per_org = b.groupBy("org_id").agg(
        F.sum(F.when(F.col("bucket") == "not_due", amt).otherwise(0.0)).alias("not_due_ar"),
        F.sum(F.when(F.col("bucket") != "not_due", amt).otherwise(0.0)).alias("overdue_ar"),
        F.sum(F.when(F.col("bucket") == ">90", amt).otherwise(0.0)).alias("over_90_ar"))
    j = m.join(per_org, "org_id", "left")
    return j.select("org_id", "open_ar", "open_ap", "dso", "dpo", "ccc", "working_capital",
                    _zero("not_due_ar"), _zero("overdue_ar"), _zero("over_90_ar"))


def daily_revenue(spark, inv_cur: DataFrame, org_id: int = DEFAULT_ORG, as_of=DEFAULT_AS_OF,
                  days: int = 30) -> DataFrame:
    a = _a(as_of)
    start = F.date_sub(a, days - 1)
    rows = inv_cur.where((F.col("org_id") == org_id) & ~F.col("status").isin(*INACTIVE_STATUSES)
                         & (F.col("issue_date") >= start) & (F.col("issue_date") <= a))
    per_day = rows.groupBy(F.col("issue_date").alias("day")).agg(F.sum("total_amount").cast("double").alias("rev"))
    cal = spark.range(1).select(F.explode(F.sequence(start, a)).alias("day"))
    j = cal.join(per_day, "day", "left").withColumn("revenue", F.coalesce("rev", F.lit(0.0))).drop("rev")
    total = F.sum("revenue").over(Window.partitionBy())
    return j.select("day", "revenue", total.alias("period_total"),
                    F.round(total / F.lit(float(days)), 2).alias("period_avg"))


def ledger_kpis(inv_cur: DataFrame, bill_cur: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = _a(as_of)

    def side(cur, name):
        rows = cur.where(F.col("org_id").isNotNull() & ~F.col("status").isin("draft", "cancelled", "paid")
                         & (F.col("remaining") > 0))
        return rows.groupBy("org_id").agg(
            F.count(F.lit(1)).alias("unpaid_count"),
            F.coalesce(F.sum(F.when(F.col("due_date") < a, F.col("remaining"))), F.lit(0))
            .cast("double").alias("overdue_amount"),
            F.count(F.when((F.col("due_date") >= F.date_add(a, 1)) & (F.col("due_date") <= F.date_add(a, 7)), 1))
            .alias("due_soon_count"),
            F.round(F.avg(F.datediff(a, F.col("issue_date"))), 2).alias("mean_age_days")
        ).withColumn("side", F.lit(name))
    cols = ["org_id", "side", "unpaid_count", "overdue_amount", "due_soon_count", "mean_age_days"]
    return side(inv_cur, "AR").select(*cols).unionByName(side(bill_cur, "AP").select(*cols))


def peak_day(inv_cur: DataFrame) -> DataFrame:
    """Best revenue day per tenant and month (ties to the earliest day), two aggregations."""
    rows = inv_cur.where(F.col("org_id").isNotNull() & ~F.col("status").isin(*INACTIVE_STATUSES))
    daily = rows.groupBy("org_id", F.col("issue_date").alias("day")).agg(
        F.sum("total_amount").cast("double").alias("revenue"))
    epoch = F.lit("1970-01-01").cast("date")
    m = daily.groupBy("org_id", F.trunc("day", "month").alias("month")).agg(
        F.max(F.struct("revenue", (-F.datediff("day", epoch)).alias("neg_day"), "day")).alias("_p"),
        F.sum("revenue").alias("month_revenue"))
    return m.select("org_id", "month", F.col("_p.day").alias("peak_date"), F.col("_p.revenue").alias("peak_revenue"),
                    "month_revenue")


def report_with_total(lines: DataFrame) -> DataFrame:
    """Monthly revenue per channel plus one grand-total row computed from the detail rows."""
    detail = lines.groupBy("month_date", "channel").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("revenue").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"))
    total = detail.agg(F.sum("line_count").cast("bigint").alias("line_count"), F.sum("revenue").alias("revenue"),
                       F.sum("gross_profit").alias("gross_profit")).select(
        F.lit(None).cast("date").alias("month_date"), F.lit("TOTAL").alias("channel"),
        "line_count", "revenue", "gross_profit")
    return detail.unionByName(total)


def paged_listing(inv_cur: DataFrame, org_id: int = DEFAULT_ORG, status=None, customer_id=None,
                  date_from=None, date_to=None, offset: int = 0, limit: int = 20) -> DataFrame:
    rows = inv_cur.where(F.col("org_id") == org_id)
    if status is not None:
        rows = rows.where(F.col("status") == status.strip().lower())
    if customer_id is not None:
        rows = rows.where(F.col("customer_id") == customer_id)
    if date_from is not None:
        rows = rows.where(F.col("issue_date") >= _a(date_from))
    if date_to is not None:
        rows = rows.where(F.col("issue_date") <= _a(date_to))
    rows = rows.select("id", "invoice_no", "customer_id", "issue_date", "due_date", "total_amount", "status")
    total = rows.agg(F.count(F.lit(1)).alias("total_count"))
    page = rows.orderBy(F.col("issue_date").desc(), F.col("id").desc()).offset(offset).limit(limit)
    return page.crossJoin(total)


def text_search(parties: DataFrame, org_id: int = DEFAULT_ORG, term: str = "cong") -> DataFrame:
    rows = parties.where(F.col("org_id") == org_id)
    t = (term or "").strip()
    if t:
        needle = F.lower(F.lit(t))
        cond = None
        for c in ["name", "code", "email", "phone"]:
            m = F.coalesce(F.instr(F.lower(F.col(c)), needle) > 0, F.lit(False))
            cond = m if cond is None else cond | m
        rows = rows.where(cond)
    return rows.select("id", "kind", "code", "name", "email", "phone")


def active_tenants(invoices: DataFrame, pays: DataFrame, fallback: int = 1) -> DataFrame:
    """Tenants with any invoice or payment version; a fallback row when there are none."""
    u = invoices.select("org_id", "updated_at").unionByName(pays.select("org_id", "updated_at"))
    agg = u.where(F.col("org_id").isNotNull()).groupBy("org_id").agg(F.min("updated_at").alias("first_activity"))
    spark = invoices.sparkSession
    fb = spark.createDataFrame([(1, fallback)], "k int, org_id bigint")
    present = agg.select(F.lit(1).alias("k")).limit(1)
    fb = fb.join(present, "k", "left_anti").select("org_id", F.lit(None).cast("timestamp").alias("first_activity"))
    return agg.unionByName(fb)


def unified_ar(stg_ar: DataFrame, inv_cur: DataFrame) -> DataFrame:
    """Legacy and application invoices in one training table with classes and on-time label."""
    legacy = stg_ar.select(
        F.lit("legacy").alias("data_source"), F.col("invoice_id").cast("string").alias("id"), "amount_vnd",
        F.col("posting_date").alias("issue_date"), "due_date", F.col("clear_date").alias("paid_date"))
    app = inv_cur.where(~F.col("status").isin(*INACTIVE_STATUSES)).select(
        F.lit("app").alias("data_source"), F.col("id").cast("string").alias("id"),
        F.col("total_amount").cast("double").alias("amount_vnd"), "issue_date", "due_date",
        F.when(F.col("status") == "paid", F.to_date("updated_at")).alias("paid_date"))
    u = legacy.unionByName(app)
    amt = F.col("amount_vnd")
    late = F.datediff("paid_date", "due_date")
    return u.select(
        F.concat_ws(":", "data_source", "id").alias("invoice_key"), "data_source", "amount_vnd", "issue_date",
        "due_date", "paid_date", F.datediff("due_date", "issue_date").alias("term_days"),
        F.when(amt < 10_000_000, "small").when(amt < 100_000_000, "medium").when(amt.isNotNull(), "large")
        .alias("amount_class"),
        late.alias("days_late"),
        F.when(late.isNull(), F.lit(None)).when(late <= 0, "on_time").when(late <= 30, "1_30")
        .when(late <= 60, "31_60").otherwise("60_plus").alias("overdue_class"),
        F.when(late <= 0, 1).when(late > 0, 0).alias("label_on_time"))


# ---------------------------------------------------------------- builders

def _cur(lake):
    return st.app_invoices_current(lake.app_invoices)


def build_invoice_aging_snapshot(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return invoice_aging_snapshot(_cur(Lake(spark, data_dir)), as_of)


def build_aging_buckets_ar(spark, data_dir: str, org_id: int = DEFAULT_ORG, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = aging_buckets(_cur(Lake(spark, data_dir)), AR_OPEN_STATUSES, as_of, "invoice_count", org_id)
    return b.select("bucket", "invoice_count", "amount", "pct_of_total")


def build_aging_buckets_ap(spark, data_dir: str, org_id: int = DEFAULT_ORG, as_of=DEFAULT_AS_OF) -> DataFrame:
    b = aging_buckets(st.ap_bills_current(Lake(spark, data_dir).ap_bills), AP_OPEN_STATUSES, as_of,
                      "bill_count", org_id)
    return b.select("bucket", "bill_count", "amount", "pct_of_total")


def build_aging_report_ar(spark, data_dir: str, org_id: int = DEFAULT_ORG, as_of=DEFAULT_AS_OF,
                          export: bool = True) -> DataFrame:
    lake = Lake(spark, data_dir)
    r = aging_report(_cur(lake), lake.parties, AR_OPEN_STATUSES, as_of, org_id, "invoice_no", "customer_id",
                     "customer_name")
    if export:
        export_csv(spark, r, "aging_report_ar")
    return r


def build_aging_report_ap(spark, data_dir: str, org_id: int = DEFAULT_ORG, as_of=DEFAULT_AS_OF,
                          export: bool = True) -> DataFrame:
    lake = Lake(spark, data_dir)
    r = aging_report(st.ap_bills_current(lake.ap_bills), lake.parties, AP_OPEN_STATUSES, as_of, org_id,
                     "bill_no", "supplier_id", "supplier_name")
    if export:
        export_csv(spark, r, "aging_report_ap")
    return r


def build_dso_dpo_ccc(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, data_dir)
    return dso_dpo_ccc(_cur(lake), st.ap_bills_current(lake.ap_bills), st.app_payments_current(lake.app_payments),
                       as_of)


def build_dashboard_summary(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, data_dir)
    return dashboard_summary(_cur(lake), st.ap_bills_current(lake.ap_bills),
                             st.app_payments_current(lake.app_payments), as_of)


def build_daily_revenue(spark, data_dir: str, org_id: int = DEFAULT_ORG, as_of=DEFAULT_AS_OF,
                        days: int = 30) -> DataFrame:
    return daily_revenue(spark, _cur(Lake(spark, data_dir)), org_id, as_of, days)


def build_ledger_kpis(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, data_dir)
    return ledger_kpis(_cur(lake), st.ap_bills_current(lake.ap_bills), as_of)


def build_peak_day(spark, data_dir: str) -> DataFrame:
    return peak_day(_cur(Lake(spark, data_dir)))


def build_report_with_total(spark, data_dir: str) -> DataFrame:
    from ledgerlake.plans.facts import sales_lines
    return report_with_total(sales_lines(Lake(spark, data_dir)))


def build_paged_listing(spark, data_dir: str, org_id: int = DEFAULT_ORG, **filters) -> DataFrame:
    return paged_listing(_cur(Lake(spark, data_dir)), org_id, **filters)


def build_text_search(spark, data_dir: str, org_id: int = DEFAULT_ORG, term: str = "cong") -> DataFrame:
    return text_search(Lake(spark, data_dir).parties, org_id, term)


def build_active_tenants(spark, data_dir: str, fallback: int = 1) -> DataFrame:
    lake = Lake(spark, data_dir)
    return active_tenants(lake.app_invoices, lake.app_payments, fallback)


def build_unified_ar(spark, data_dir: str) -> DataFrame:
    from ledgerlake.plans.facts import ar_invoices
    lake = Lake(spark, data_dir)
    return unified_ar(ar_invoices(lake), _cur(lake))
