"""Feature tables, training and scoring sets, and statistical outlier flags.

Per-entity history features (gaps between payments, prior invoices of a
customer) are computed on per-(entity, day) pre-aggregates, so a window
partition holds at most one row per calendar day of an entity however many
rows that entity has; a hot customer does not become a hot window task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import as_date, iso_weekday, lit_date
from ledgerlake.operators.lookups import bounded_broadcast
from ledgerlake.plans import staging as st
from ledgerlake.plans.dims import dim_date
from ledgerlake.plans.facts import DEFAULT_AS_OF, ar_invoices, bank_fact, payments, sales_lines
from ledgerlake.sources.tables import Lake

INACTIVE = ["draft", "cancelled"]


def _a(as_of):
    return lit_date(as_date(as_of))


def value_segment(monetary, frequency, recency) -> F.Column:
    m, f, r = F.col(monetary), F.col(frequency), F.col(recency)
    return (F.when((m > 500_000_000) & (f > 10), "VIP").when(m > 100_000_000, "High Value")
            .when(r > 90, "Inactive").otherwise("Regular"))


# ---------------------------------------------------------------- customers

def ftr_customer_rfm(lines: DataFrame, pay: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = _a(as_of)
    ltm_start = F.add_months(a, -12)
    l = lines.select(st.customer_number("customer_code").alias("customer_no"), "month_date", "revenue")
    l = l.where(F.col("customer_no").isNotNull())
    in_ltm = F.col("month_date") >= ltm_start
    g = l.groupBy("customer_no").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_order_value"), F.min("month_date").alias("first_order_date"),
        F.max("month_date").alias("last_order_date"),
        F.count(F.when(in_ltm, 1)).alias("frequency_ltm"),
        F.coalesce(F.sum(F.when(in_ltm, F.col("revenue"))), F.lit(0.0)).alias("monetary_ltm"))
    p = pay.where(F.col("is_successful") & F.col("customer_no").isNotNull() & (F.col("payment_date") >= ltm_start))
    pg = p.groupBy("customer_no").agg(F.count(F.lit(1)).alias("payments_ltm"),
                                      F.sum("amount_vnd").alias("paid_ltm"))
    j = g.join(pg, "customer_no", "left")
    j = j.select("customer_no", "total_orders", "total_revenue", "avg_order_value", "first_order_date",
                 "last_order_date", F.datediff(a, F.col("last_order_date")).alias("recency_days"),
                 "frequency_ltm", "monetary_ltm",
                 F.coalesce(F.col("payments_ltm"), F.lit(0)).cast("bigint").alias("payments_ltm"),
                 F.coalesce(F.col("paid_ltm"), F.lit(0.0)).alias("paid_ltm"))
    j = j.withColumn("completion_rate", F.when(F.col("frequency_ltm") == 0, F.lit(0.0)).otherwise(
        F.round(F.col("payments_ltm") / F.col("frequency_ltm"), 4)))
    return j.withColumn("segment", value_segment("monetary_ltm", "frequency_ltm", "recency_days"))


# ---------------------------------------------------------------- invoices

def ftr_invoice_risk(stg_ar: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = _a(as_of)
    rows = stg_ar.where(F.col("posting_date") <= a)
    due = F.col("due_date")
    past = F.when(due.isNull(), F.lit(None)).when(F.col("is_open"), F.greatest(F.datediff(a, due), F.lit(0))) \
        .otherwise(F.lit(0))
    late = F.coalesce(F.col("clear_date") > F.col("due_date"), F.lit(False))
    # prior history on per (customer, posting day) counts: running totals over days
    per_day = rows.groupBy("customer_code", "posting_date").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(late, 1)).alias("_late"))
    w = Window.partitionBy("customer_code").orderBy("posting_date").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select("customer_code", "posting_date",
                             F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("bigint").alias("cust_prior_invoices"),
                             F.coalesce(F.sum("_late").over(w), F.lit(0)).cast("bigint").alias("cust_prior_late"))
    out = rows.select("invoice_id", "customer_code", "amount_vnd", "posting_date", "due_date", "clear_date",
                      "is_open", F.datediff(due, F.col("posting_date")).alias("days_to_due"),
                      past.cast("int").alias("days_past_due"))
    out = out.withColumn("is_overdue_30", F.coalesce((F.col("days_past_due") > 30).cast("int"), F.lit(0)))
    out = out.withColumn("is_overdue_60", F.coalesce((F.col("days_past_due") > 60).cast("int"), F.lit(0)))
    out = out.withColumn("amount_log", F.when(F.col("amount_vnd") >= 0, F.log1p("amount_vnd")))
    return out.join(per_day, ["customer_code", "posting_date"], "left")


INVOICE_RISK_COLUMNS = ["invoice_id", "customer_code", "amount_vnd", "days_to_due", "days_past_due", "is_overdue_30",
                        "is_overdue_60", "amount_log", "cust_prior_invoices", "cust_prior_late"]


# ---------------------------------------------------------------- payments

def ftr_payment_pattern(pay: DataFrame) -> DataFrame:
    """Gap statistics from per-(customer, day) counts; exact, including same-day zeros."""
    p = pay.where(F.col("is_successful") & F.col("customer_no").isNotNull() & F.col("payment_date").isNotNull())
    per_cust = p.groupBy("customer_no").agg(
        F.min("method").alias("preferred_method"), F.avg("amount_vnd").alias("avg_amount_vnd"),
        F.sum("amount_vnd").alias("total_amount_vnd"), F.count(F.lit(1)).alias("payment_count"))
    days = p.groupBy("customer_no", "payment_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("customer_no").orderBy("payment_date")
    days = days.withColumn("_gap", F.datediff("payment_date", F.lag("payment_date").over(w)))
    g = days.groupBy("customer_no").agg(
        F.sum("_gap").alias("_sum"), F.sum(F.col("_gap") * F.col("_gap")).alias("_sq"),
        F.min("_gap").alias("_min"), F.max("_gap").alias("_max"), F.max("_n").alias("_maxn"),
        F.count(F.lit(1)).alias("_days"))
    j = per_cust.join(g, "customer_no", "left")
    n = F.col("payment_count") - 1
    s = F.coalesce(F.col("_sum"), F.lit(0)).cast("double")
    sq = F.coalesce(F.col("_sq"), F.lit(0)).cast("double")
    var = (sq - s * s / n) / (n - 1)
    has_zero = F.col("_maxn") > 1
    min_gap = F.when(n < 1, F.lit(None)).when(has_zero, F.lit(0)).otherwise(F.col("_min"))
    max_gap = F.when(n < 1, F.lit(None)).otherwise(F.coalesce(F.col("_max"), F.lit(0)))
    return j.select(
        "customer_no", "preferred_method",
        F.when(n >= 1, s / n).alias("avg_gap_days"),
        F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev_gap_days"),
        min_gap.cast("int").alias("min_gap_days"), max_gap.cast("int").alias("max_gap_days"),
        "avg_amount_vnd", "total_amount_vnd", "payment_count")


def preferred_method_mode(pay: DataFrame) -> DataFrame:
    p = pay.where(F.col("is_successful") & F.col("customer_no").isNotNull())
    counts = p.groupBy("customer_no", "method").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("customer_no").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("method"))).alias("_b"), F.sum("n").alias("total"))
    return best.select("customer_no", F.col("_b.method").alias("preferred_method"),
                       (-F.col("_b.neg")).alias("method_count"),
                       F.round(-F.col("_b.neg") / F.col("total"), 4).alias("method_share"))


# ---------------------------------------------------------------- calendar features

def ftr_seasonality(cal: DataFrame) -> DataFrame:
    two_pi = 2 * math.pi
    return cal.select(
        "date", "is_weekend", "is_holiday",
        (F.col("day") <= 3).cast("int").alias("is_beginning_of_month"),
        (F.col("day") >= 28).cast("int").alias("is_end_of_month"),
        F.sin(two_pi * F.col("day_of_year") / 365.25).alias("sin_doy"),
        F.cos(two_pi * F.col("day_of_year") / 365.25).alias("cos_doy"),
        F.sin(two_pi * F.col("month") / 12).alias("sin_month"), F.cos(two_pi * F.col("month") / 12).alias("cos_month"),
        F.sin(two_pi * F.col("iso_weekday") / 7).alias("sin_weekday"),
        F.cos(two_pi * F.col("iso_weekday") / 7).alias("cos_weekday"))


def seasonality(spark, code_maps: DataFrame, start=None, end=None) -> DataFrame:
    from ledgerlake.plans.dims import CALENDAR_END, CALENDAR_START
    return ftr_seasonality(dim_date(spark, start or CALENDAR_START, end or CALENDAR_END, code_maps))


def _posting_features(risk: DataFrame, season: DataFrame) -> DataFrame:
    s = F.broadcast(season.select(F.col("date").alias("posting_date"), "is_holiday", "is_end_of_month"))
    return risk.join(s, "posting_date", "left").withColumn(
        "posting_weekday", iso_weekday("posting_date")).withColumn("posting_month", F.month("posting_date"))


TRAINING_COLUMNS = ["invoice_id", "amount_log", "days_to_due", "cust_prior_invoices", "cust_prior_late",
                    "posting_weekday", "posting_month", "is_holiday", "is_end_of_month", "label_days_to_pay"]


def training_payment_pred(risk: DataFrame, season: DataFrame) -> DataFrame:
    r = risk.where(~F.col("is_open") & F.col("clear_date").isNotNull() & F.col("posting_date").isNotNull())
    r = _posting_features(r, season)
    label = F.least(F.greatest(F.datediff("clear_date", "posting_date"), F.lit(0)), F.lit(180))
    return r.withColumn("label_days_to_pay", label.cast("int")).select(*TRAINING_COLUMNS, "posting_date")


SCORING_COLUMNS = ["invoice_id", "customer_code", "amount_vnd", "is_overdue_30", "is_overdue_60", "amount_log",
                   "days_to_due", "cust_recency_days", "cust_frequency_ltm", "cust_revenue_ltm", "customer_segment"]


def scoring_set(stg_ar: DataFrame, risk: DataFrame, season: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = _a(as_of)
    hist = stg_ar.where(F.col("posting_date") <= a)
    ltm = F.col("posting_date") >= F.add_months(a, -12)
    cust = hist.groupBy("customer_code").agg(
        F.max("posting_date").alias("_last"), F.count(F.when(ltm, 1)).alias("cust_frequency_ltm"),
        F.coalesce(F.sum(F.when(ltm, F.col("amount_vnd"))), F.lit(0.0)).alias("cust_revenue_ltm"))
    cust = cust.withColumn("cust_recency_days", F.datediff(a, F.col("_last")))
    cust = cust.withColumn("customer_segment",
                           value_segment("cust_revenue_ltm", "cust_frequency_ltm", "cust_recency_days"))
    r = _posting_features(risk.where(F.col("is_open")), season)
    return r.join(cust, "customer_code", "left").select(*SCORING_COLUMNS, "posting_weekday", "posting_month",
                                                        "is_holiday", "is_end_of_month", "cust_prior_invoices",
                                                        "cust_prior_late", "posting_date")


SEGMENT_POINTS = {"Inactive": 15, "Regular": 5, "High Value": 2, "VIP": 0}


def ar_priority_scores(scoring: DataFrame) -> DataFrame:
    s = scoring.where(F.col("amount_vnd") > 0)
    proxy = F.when(F.col("is_overdue_60") == 1, 75).when(F.col("is_overdue_30") == 1, 45).otherwise(0)
    overdue = (F.when(proxy == 0, 0).when(proxy <= 30, 10).when(proxy <= 60, 20).when(proxy <= 90, 30).otherwise(40))
    amt = F.col("amount_vnd")
    amount = F.when(amt >= 10_000_000, 30).when(amt >= 5_000_000, 20).when(amt >= 1_000_000, 10).otherwise(5)
    seg = None
    for name, pts in SEGMENT_POINTS.items():
        c = F.col("customer_segment") == name
        seg = F.when(c, pts) if seg is None else seg.when(c, pts)
    seg = seg.otherwise(0)
    rec = F.col("cust_recency_days")
    recency = F.when(rec > 180, 10).when(rec > 90, 5).when(rec > 30, 2).otherwise(0)
    fr = F.col("cust_frequency_ltm")
    freq = F.when(fr == 0, 5).when(fr < 3, 3).otherwise(0)
    out = s.select("invoice_id", "customer_code", "amount_vnd", overdue.cast("int").alias("overdue_score"),
                   amount.cast("int").alias("amount_score"), (seg + recency + freq).cast("int").alias("risk_score"))
    out = out.withColumn("priority_score", F.col("overdue_score") + F.col("amount_score") + F.col("risk_score"))
    out = out.withColumn("priority_tier", F.when(F.col("priority_score") >= 70, "URGENT")
                         .when(F.col("priority_score") >= 50, "HIGH").when(F.col("priority_score") >= 30, "MEDIUM")
                         .otherwise("LOW"))
    return out.join(dense_rank_desc(out, "priority_score", "priority_rank"), "priority_score", "left").select(
        "invoice_id", "customer_code", "amount_vnd", "overdue_score", "amount_score", "risk_score",
        "priority_score", "priority_tier", "priority_rank")


def dense_rank_desc(df: DataFrame, col: str, name: str) -> DataFrame:
    """Dense rank (highest = 1) of the distinct values of a low-cardinality column.

    Ranking the few distinct values and joining them back avoids an
    unpartitioned window over every row; the value set is size-checked
    before it is broadcast.
    """
    vals = df.select(col).distinct()
    ranked = vals.withColumn(name, F.dense_rank().over(Window.orderBy(F.col(col).desc())).cast("int"))
    return bounded_broadcast(ranked)


# ---------------------------------------------------------------- cash-flow series

SERIES_REGRESSORS = ["is_weekend", "is_holiday", "is_beginning_of_month", "is_end_of_month", "sin_month", "cos_month",
                     "sin_weekday", "cos_weekday"]


def daily_cashflow(fact_bank: DataFrame, season: DataFrame) -> DataFrame:
    rows = fact_bank.where(F.col("txn_date").isNotNull() & F.col("direction").isin("in", "out"))
    g = rows.groupBy(F.col("txn_date").alias("ds")).agg(
        F.coalesce(F.sum(F.when(F.col("direction") == "in", F.col("inflow_vnd"))), F.lit(0.0)).alias("total_cash_in"),
        F.coalesce(F.sum(F.when(F.col("direction") == "out", F.col("outflow_vnd"))), F.lit(0.0))
        .alias("total_cash_out"))
    g = g.withColumn("y", F.col("total_cash_in") - F.col("total_cash_out"))
    s = F.broadcast(season.select(F.col("date").alias("ds"), *SERIES_REGRESSORS))
    return g.join(s, "ds", "left").select("ds", "y", "total_cash_in", "total_cash_out", *SERIES_REGRESSORS)


def daily_cashflow_by_type(inv_cur: DataFrame, bill_cur: DataFrame, pay_cur: DataFrame,
                           as_of=DEFAULT_AS_OF, months: int = 24) -> DataFrame:
    a = _a(as_of)
    start = F.add_months(a, -months)

    def flows(df, date_col, amt_col, name):
        d = F.col(date_col)
        return df.where(F.col("org_id").isNotNull() & (d >= start) & (d < a)).select(
            "org_id", F.lit(name).alias("flow_type"), d.alias("day"), F.col(amt_col).cast("double").alias("amt"))
    live = ~F.col("status").isin(*INACTIVE)
    u = (flows(pay_cur, "transaction_date", "amount", "collection")
         .unionByName(flows(inv_cur.where(live), "issue_date", "total_amount", "invoiced"))
         .unionByName(flows(bill_cur.where(live), "issue_date", "total_amount", "billed")))
    daily = u.groupBy("org_id", "flow_type", "day").agg(F.sum("amt").alias("amount"))
    w = Window.partitionBy("org_id", "flow_type").orderBy("day")
    return daily.select("org_id", "flow_type", "day", "amount", F.lag("amount").over(w).alias("prev_amount"),
                        F.avg("amount").over(w.rowsBetween(-6, 0)).alias("ma7"))


# ---------------------------------------------------------------- z-scores

def zscore_grouped(pay: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Amount z-score within method and within country.

    Group statistics are aggregated (map-side partial) and joined back,
    rather than computed with a window, so a dominant method or country does
    not put all its rows into one task.
    """
    p = pay.where(F.col("amount_vnd").isNotNull()).select(
        "payment_id", "method", F.trim("shipping_country").alias("country"), "amount_vnd")

    def stats(key):
        g = p.groupBy(key).agg(F.avg("amount_vnd").alias(f"_mu_{key}"), F.stddev_samp("amount_vnd").alias(f"_sd_{key}"))
        return bounded_broadcast(g)
    m = stats("method").withColumnRenamed("method", "_k_method")
    c = stats("country").withColumnRenamed("country", "_k_country")
    j = p.join(m, p["method"].eqNullSafe(m["_k_method"]), "left").join(c, p["country"].eqNullSafe(c["_k_country"]), "left")

    def z(key):
        sd = F.col(f"_sd_{key}")
        return F.when(sd.isNotNull() & (sd != 0), (F.col("amount_vnd") - F.col(f"_mu_{key}")) / sd)
    j = j.select("payment_id", "method", "country", "amount_vnd", z("method").alias("z_method"),
                 z("country").alias("z_country"))
    susp = F.coalesce(F.abs("z_method") > threshold, F.lit(False)) | F.coalesce(F.abs("z_country") > threshold,
                                                                                F.lit(False))
    return j.withColumn("is_suspected", susp)


def zscore_outliers(payments_raw: DataFrame, org_id: int = 1, as_of=DEFAULT_AS_OF, start="2024-10-01",
                    end="2024-12-31", window_days: int = 90, z: float = 1.5, limit: int = 100) -> DataFrame:
    from ledgerlake.operators.dedup import latest_version, present
    a = _a(as_of)
    cur = latest_version(payments_raw, "id", ["updated_at", "amount", present("org_id")])
    pop = cur.where((F.col("org_id") == org_id) & F.col("amount").isNotNull()).select(
        "id", "transaction_date", F.col("amount").cast("double").alias("amount"), "account_id")
    ref = pop.where((F.col("transaction_date") >= F.date_sub(a, window_days)) & (F.col("transaction_date") <= a))
    stats = ref.agg(F.avg("amount").alias("_mu"), F.stddev_samp("amount").alias("_sd"))
    rows = pop.where((F.col("transaction_date") >= _a(start)) & (F.col("transaction_date") <= _a(end))).crossJoin(stats)
    rows = rows.where(F.col("_sd").isNotNull() & (F.col("_sd") != 0))
    rows = rows.withColumn("z_score", (F.col("amount") - F.col("_mu")) / F.col("_sd")).where(F.abs("z_score") > z)
    az = F.abs("z_score")
    sev = F.when(az > 3, "CRITICAL").when(az > 2.5, "HIGH").when(az > 2, "MEDIUM").otherwise("LOW")
    top = rows.orderBy(F.col("transaction_date").desc(), az.desc(), F.col("id")).limit(limit)
    return top.select("id", "transaction_date", "amount", "z_score", sev.alias("severity"), "account_id")


# ---------------------------------------------------------------- text features

def _tokens(text: F.Column) -> F.Column:
    return F.filter(F.split(text, " "), lambda x: x != "")


def txn_text_features(bank: DataFrame) -> DataFrame:
    """Normalised tokens and counts of the counterparty and remittance text of each booking."""
    b = bank.dropDuplicates(["booking_id"])

    def norm(c):
        t = F.lower(F.coalesce(F.col(c), F.lit("")))
        return F.trim(F.regexp_replace(F.regexp_replace(t, r"[^\p{L}\p{N}]+", " "), r"\s+", " "))
    cp, rm = norm("ctpty_nm"), norm("rmt_inf_ustrd1")
    out = b.select(F.col("booking_id").alias("txn_id"), cp.alias("counterparty_norm"), rm.alias("remittance_norm"))
    out = out.withColumn("counterparty_tokens", _tokens(F.col("counterparty_norm")))
    out = out.withColumn("remittance_tokens", _tokens(F.col("remittance_norm")))
    all_t = F.concat("counterparty_tokens", "remittance_tokens")
    return out.select(
        "txn_id", "counterparty_norm", "counterparty_tokens",
        F.size("counterparty_tokens").alias("counterparty_token_count"),
        F.size("remittance_tokens").alias("remittance_token_count"),
        F.size(F.array_distinct(all_t)).alias("distinct_token_count"),
        F.size(F.filter(all_t, lambda x: x.rlike(r"^\d+$"))).alias("numeric_token_count"),
        F.length("remittance_norm").alias("remittance_chars"),
        F.nullif(F.regexp_extract("counterparty_norm", r"don hang (\d+)", 1), F.lit("")).alias("order_reference"),
        F.col("counterparty_norm").rlike(r"^(kh|khach|customer)\b").alias("names_customer"))


# ---------------------------------------------------------------- builders

def build_ftr_customer_rfm(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, data_dir)
    return ftr_customer_rfm(sales_lines(lake), payments(lake), as_of)


def build_ftr_invoice_risk(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ftr_invoice_risk(ar_invoices(Lake(spark, data_dir)), as_of).select(*INVOICE_RISK_COLUMNS)


def build_ftr_payment_pattern(spark, data_dir: str) -> DataFrame:
    return ftr_payment_pattern(payments(Lake(spark, data_dir)))


def build_preferred_method_mode(spark, data_dir: str) -> DataFrame:
    return preferred_method_mode(payments(Lake(spark, data_dir)))


def build_ftr_seasonality(spark, data_dir: str) -> DataFrame:
    return seasonality(spark, Lake(spark, data_dir).code_maps)


def build_training_payment_pred(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, data_dir)
    risk = ftr_invoice_risk(ar_invoices(lake), as_of)
    return training_payment_pred(risk, seasonality(spark, lake.code_maps)).select(*TRAINING_COLUMNS)


def scoring_frame(spark, lake: Lake, as_of=DEFAULT_AS_OF) -> DataFrame:
    stg = ar_invoices(lake)
    return scoring_set(stg, ftr_invoice_risk(stg, as_of), seasonality(spark, lake.code_maps), as_of)


def build_scoring_set(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return scoring_frame(spark, Lake(spark, data_dir), as_of).select(*SCORING_COLUMNS)


def build_ar_priority_scores(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return ar_priority_scores(scoring_frame(spark, Lake(spark, data_dir), as_of))


def cashflow_series(spark, lake: Lake) -> DataFrame:
    return daily_cashflow(bank_fact(lake), seasonality(spark, lake.code_maps))


def build_daily_cashflow(spark, data_dir: str) -> DataFrame:
    return cashflow_series(spark, Lake(spark, data_dir))


def build_daily_cashflow_by_type(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, data_dir)
    return daily_cashflow_by_type(st.app_invoices_current(lake.app_invoices), st.ap_bills_current(lake.ap_bills),
                                  st.app_payments_current(lake.app_payments), as_of)


def build_zscore_grouped(spark, data_dir: str) -> DataFrame:
    return zscore_grouped(payments(Lake(spark, data_dir), keep_extra=("shipping_country",)))


def build_zscore_outliers(spark, data_dir: str, org_id: int = 1, as_of=DEFAULT_AS_OF, start="2024-10-01",
                          end="2024-12-31") -> DataFrame:
    return zscore_outliers(Lake(spark, data_dir).app_payments, org_id, as_of, start, end)


def build_txn_text_features(spark, data_dir: str) -> DataFrame:
    return txn_text_features(Lake(spark, data_dir).bank_txns)
