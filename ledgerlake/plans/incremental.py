"""Incremental maintenance of stored tables.

A stored table is a table of Spark's catalog (``StoredTable``).  Appends write only the
new rows.  Merges overwrite only the partitions that hold changed keys.  Rerunning a run
yields the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import as_date, lit_date, lit_ts
from ledgerlake.plans import staging as st
from ledgerlake.plans.dims import dim_customer
from ledgerlake.plans.features import ftr_customer_rfm, ftr_payment_pattern
from ledgerlake.plans.forecasting import naive_forecast_all
from ledgerlake.plans.ledger import active_tenants
from ledgerlake.sources.tables import Lake, StoredTable, new_table

CUT = dt.date(2024, 7, 1)


# ---------------------------------------------------------------- generic operators

def merge_by_key(target: DataFrame, delta: DataFrame, keys) -> DataFrame:
    """Upsert: rows of ``delta`` replace or add rows of ``target`` with the same key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def append_new_keys(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Rows of ``source`` whose key is absent from ``target`` (stored rows untouched)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return source.join(target.select(*keys), keys, "left_anti").select(*target.columns)


def after_max(source: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """High-water mark: source rows strictly after the newest value stored in ``target``.

    The maximum is a one-row aggregate joined in, so the plan stays on the
    cluster and an empty target admits everything.
    """
    hw = target.agg(F.max(col).alias("_hw"))
    return source.crossJoin(hw).where(F.col("_hw").isNull() | (F.col(col) > F.col("_hw"))).drop("_hw")


def replace_window(target: DataFrame, new: DataFrame, predicate) -> DataFrame:
    """Delete rows matching ``predicate`` from ``target`` and insert ``new``."""
    return target.where(~F.coalesce(predicate, F.lit(False))).unionByName(new.select(*target.columns))


class SchemaPolicyError(ValueError):
    pass


def align_schema(target: DataFrame, batch: DataFrame, policy: str = "append_new_columns") -> tuple[DataFrame, DataFrame]:
    """Reconcile the columns of a batch with a target before an append.

    ``append_new_columns``: union of columns, missing ones NULL on either side.
    ``sync``: the batch's columns only; target columns absent from the batch are dropped.
    ``fail``: any difference in column names raises ``SchemaPolicyError``.
    A column present on both sides with different types always raises: types
    never change silently.
    """
    tt = {f.name: f.dataType for f in target.schema.fields}
    bt = {f.name: f.dataType for f in batch.schema.fields}
    for name in set(tt) & set(bt):
        if tt[name] != bt[name]:
            raise SchemaPolicyError(f"column {name} is {tt[name].simpleString()} in the target "
                                    f"and {bt[name].simpleString()} in the batch")
    if policy == "fail":
        if set(tt) != set(bt):
            raise SchemaPolicyError(f"columns differ: target only {sorted(set(tt) - set(bt))}, "
                                    f"batch only {sorted(set(bt) - set(tt))}")
        return target, batch.select(*target.columns)
    if policy == "sync":
        cols = list(batch.columns)
        return target.select(*[F.col(c) if c in tt else F.lit(None).cast(bt[c]).alias(c) for c in cols]), batch
    if policy == "append_new_columns":
        cols = list(target.columns) + [c for c in batch.columns if c not in tt]
        t = target.select(*[F.col(c) if c in tt else F.lit(None).cast(bt[c]).alias(c) for c in cols])
        b = batch.select(*[F.col(c) if c in bt else F.lit(None).cast(tt[c]).alias(c) for c in cols])
        return t, b
    raise ValueError(f"unknown policy {policy}")


def append_with_policy(table: StoredTable, batch: DataFrame, policy: str) -> StoredTable:
    """Append ``batch`` to the stored table under a schema policy; nothing is written on failure.

    Returns the table, or a new one where the columns change.
    """
    target = table.read()
    t, b = align_schema(target, batch, policy)
    if t.columns == target.columns:
        table.append(b)
        return table
    wider = new_table(table.spark, "schema_align", table.keys)
    wider.create(t.unionByName(b))
    return wider


# ---------------------------------------------------------------- jobs

def merge_customer_features(spark, lake: Lake, table: StoredTable, cut1=CUT, cut2=dt.date(2025, 1, 1)) -> DataFrame:
    """Run 1 stores RFM features as of cut1; run 2 recomputes as of cut2 the customers with
    lines in [cut1, cut2) (new customers included) and merges them by customer_no."""
    lines = st.stg_sales_lines(lake.sales_snapshot, st.load_code_maps(lake.code_maps))
    pay = st.stg_payments(lake.shop_orders, st.load_code_maps(lake.code_maps), lake.fx_rates)
    cols = ["customer_no", "recency_days", "frequency_ltm", "monetary_ltm", "segment", "as_of"]

    def run(as_of, lines_df, pay_df):
        f = ftr_customer_rfm(lines_df, pay_df, as_of)
        return f.withColumn("as_of", F.lit(as_date(as_of))).select(*cols)
    c1, c2 = lit_date(as_date(cut1)), lit_date(as_date(cut2))
    if not table.exists():
        table.create(run(cut1, lines.where(F.col("month_date") < c1), pay.where(F.col("payment_date") < c1)))
    changed = lines.where((F.col("month_date") >= c1) & (F.col("month_date") < c2)).select(
        st.customer_number("customer_code").alias("customer_no")).where(F.col("customer_no").isNotNull()).distinct()
    full = run(cut2, lines.where(F.col("month_date") < c2), pay.where(F.col("payment_date") < c2))
    delta = full.join(changed, "customer_no", "left_semi")
    return table.merge(delta)


def append_after_max(lake: Lake, table: StoredTable, cut=CUT) -> DataFrame:
    stg = st.stg_bank_txns(lake.bank_txns, lake.fx_rates).select("txn_id", "txn_date", "amount_vnd", "direction")
    if not table.exists():
        table.create(stg.where(F.col("txn_date") < lit_date(as_date(cut))))
    stored = table.read()
    inc = after_max(stg.where(F.col("txn_date").isNotNull()), stored, "txn_date")
    inc = inc.join(stored.select("txn_id"), "txn_id", "left_anti")
    return table.append(inc.select(*stored.columns))


def incremental_payments_lookback(lake: Lake, table: StoredTable, cut=CUT, lookback_days: int = 7) -> DataFrame:
    """Run 1 stages payments ingested before ``cut``; run 2 re-stages the rows ingested since
    the stored high-water mark minus the look-back and merges by payment_id (newer wins)."""
    maps = st.load_code_maps(lake.code_maps)
    orders = lake.shop_orders
    cols = ["payment_id", "status", "amount_vnd", "is_successful", "ingested_at"]

    def stage(rows):
        return st.stg_payments(rows, maps, lake.fx_rates, keep_extra=("ingested_at",)).select(*cols)
    if not table.exists():
        table.create(stage(orders.where(F.col("ingested_at") < lit_ts(as_date(cut)))))
    stored = table.read()
    hw = stored.agg(F.max("ingested_at").alias("_hw"))
    recent = orders.crossJoin(hw).where(
        F.col("_hw").isNull() | (F.col("ingested_at") >= F.col("_hw") - F.expr(f"INTERVAL {lookback_days} DAYS")))
    delta = stage(recent.drop("_hw"))
    # keep the stored row when it comes from a newer delivery than the re-staged one
    cmp = delta.alias("d").join(stored.select("payment_id", F.col("ingested_at").alias("_s_ts")), "payment_id", "left")
    delta = cmp.where(F.col("_s_ts").isNull() | (F.col("ingested_at") >= F.col("_s_ts"))).select(*cols)
    return table.merge(delta)


def refresh_changed_customers(lake: Lake, table: StoredTable, cut=CUT) -> DataFrame:
    pay = st.stg_payments(lake.shop_orders, st.load_code_maps(lake.code_maps), lake.fx_rates)
    c = lit_date(as_date(cut))
    if not table.exists():
        table.create(ftr_payment_pattern(pay.where(F.col("payment_date") < c)))
    changed = pay.where(F.col("is_successful") & (F.col("payment_date") >= c) & F.col("customer_no").isNotNull()) \
        .select("customer_no").distinct()
    delta = ftr_payment_pattern(pay.join(changed, "customer_no", "left_semi"))
    return table.merge(delta)


def replace_forecast_window(lake: Lake, table: StoredTable, model: str = "naive", version: str = "v1",
                            stored_window=("2024-10-01", "2024-12-31"),
                            new_window=("2024-12-01", "2025-01-31")) -> DataFrame:
    pays = st.app_payments_current(lake.app_payments)
    tenants = active_tenants(lake.app_invoices, lake.app_payments)

    def run(start, end):
        return naive_forecast_all(pays, tenants, start, end).select(
            "org_id", F.lit(model).alias("model_name"), F.lit(version).alias("model_version"), "forecast_date",
            "predicted", "lower_bound", "upper_bound")
    if not table.exists():
        table.create(run(*stored_window))
    # a run covers whole tenants and days, so its rows replace exactly those of its window
    return table.merge(run(*new_window))


def append_new_customers(lake: Lake, table: StoredTable, cut=CUT) -> DataFrame:
    cols = ["customer_no", "customer_key", "first_seen", "last_seen"]
    c = lit_date(as_date(cut))
    snap, orders = lake.sales_snapshot, lake.shop_orders
    if not table.exists():
        month = F.try_to_date(F.format_string("%06d", F.col("month")), "yyyyMM")
        table.create(dim_customer(snap.where(month < c), orders.where(F.to_date("order_date") < c)).select(*cols))
    stored = table.read()
    full = dim_customer(snap, orders).select(*cols)
    return table.append(append_new_keys(stored, full, "customer_no"))


# ---------------------------------------------------------------- builders (each run twice: the rerun must be a no-op)

def build_merge_customer_features(spark, data_dir: str) -> DataFrame:
    lake, t = Lake(spark, data_dir), new_table(spark, "customer_features", "customer_no")
    merge_customer_features(spark, lake, t)
    return merge_customer_features(spark, lake, t)


def build_append_after_max(spark, data_dir: str, cut=CUT) -> DataFrame:
    lake, t = Lake(spark, data_dir), new_table(spark, "bank_after_max")
    append_after_max(lake, t, cut)
    return append_after_max(lake, t, cut)


def build_incremental_payments_lookback(spark, data_dir: str, cut=CUT) -> DataFrame:
    lake, t = Lake(spark, data_dir), new_table(spark, "payments_lookback", "payment_id")
    incremental_payments_lookback(lake, t, cut)
    return incremental_payments_lookback(lake, t, cut).select("payment_id", "status", "amount_vnd", "is_successful")


def build_refresh_changed_customers(spark, data_dir: str, cut=CUT) -> DataFrame:
    lake, t = Lake(spark, data_dir), new_table(spark, "payment_pattern", "customer_no")
    refresh_changed_customers(lake, t, cut)
    out = refresh_changed_customers(lake, t, cut)
    return out.select("customer_no", "preferred_method", "avg_gap_days", "payment_count", "total_amount_vnd")


def build_replace_forecast_window(spark, data_dir: str) -> DataFrame:
    lake, t = Lake(spark, data_dir), new_table(spark, "forecasts", ["model_name", "model_version", "org_id", "forecast_date"])
    replace_forecast_window(lake, t)
    return replace_forecast_window(lake, t)


def build_append_new_customers(spark, data_dir: str, cut=CUT) -> DataFrame:
    lake, t = Lake(spark, data_dir), new_table(spark, "dim_customer")
    append_new_customers(lake, t, cut)
    return append_new_customers(lake, t, cut)
