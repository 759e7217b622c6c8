"""Scheduled jobs: the daily batch, the weekly reference-data refresh, the
weekly training run and the daily scoring run.

The daily batch is a dependency-ordered list of models.  Each model is
written as a table under ``<root>/<run_date>/attempt=<n>/<model>``; a
restarted run skips the models that its attempt has written, while a new
run of a finished run date starts the next attempt.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import as_date
from ledgerlake.plans import anomaly, collections_forecast, dims, facts, features, forecasting, kpis, quality, reconcile
from ledgerlake.plans import staging as st
from ledgerlake.plans.ledger import active_tenants
from ledgerlake.session import new_work_path, short_lived_shuffles, stored
from ledgerlake.sources import payloads
from ledgerlake.sources.tables import Lake, write_partitioned

RUN_DATE = dt.date(2025, 1, 1)


def _jfs(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark, path) -> bool:
    fs, p = _jfs(spark, path)
    return bool(fs.exists(p))


def _touch(spark, path) -> None:
    fs, p = _jfs(spark, path)
    fs.create(p, True).close()


def daily_models(spark, lake: Lake, run_date):
    """(name, builder) in dependency order; builders read earlier models through ``get``."""
    maps = st.load_code_maps(lake.code_maps)
    return [
        ("stg_bank_txns", lambda get: st.stg_bank_txns(lake.bank_txns, lake.fx_rates)),
        ("stg_sales_lines", lambda get: st.stg_sales_lines(lake.sales_snapshot, maps).select(*st.SALES_LINE_COLUMNS)),
        ("stg_ar_invoices", lambda get: st.stg_ar_invoices(lake.ar_invoices_raw, lake.fx_rates)),
        ("stg_payments", lambda get: st.stg_payments(lake.shop_orders, maps, lake.fx_rates,
                                                     keep_extra=("product_id",))),
        ("stg_shipments", lambda get: st.stg_shipments(lake.shop_orders, maps)),
        ("dim_date", lambda get: dims.dim_date(spark, code_maps=lake.code_maps)),
        ("dim_customer", lambda get: dims.dim_customer(lake.sales_snapshot, lake.shop_orders)),
        ("dim_product", lambda get: dims.dim_product(lake.sales_snapshot, lake.shop_orders)),
        ("fact_bank_txn", lambda get: facts.fact_bank_txn(get("stg_bank_txns"))),
        # rebalanced before the keys are hashed, which are most of a fact's bytes
        ("fact_orders", lambda get: facts.fact_orders(st.stg_sales_lines(lake.sales_snapshot.hint("rebalance", "month"), maps))
         .select(*facts.FACT_ORDER_COLUMNS)),
        ("fact_payments", lambda get: facts.fact_payments(get("stg_payments"))),
        ("fact_shipments", lambda get: facts.fact_shipments(get("stg_shipments"))),
        ("fact_ar_invoices", lambda get: facts.fact_ar_invoices(get("stg_ar_invoices"), run_date)),
        ("fact_sales", lambda get: facts.fact_sales(get("stg_sales_lines"))),
        ("link_bank_payment", lambda get: reconcile.link_bank_payment(get("fact_bank_txn"), get("stg_payments"))),
        ("link_order_payment", lambda get: reconcile.link_order_payment(get("stg_sales_lines"), get("stg_payments"))),
        ("link_order_shipment", lambda get: reconcile.link_order_shipment(get("stg_payments"), get("stg_shipments"))),
        ("kpi_ar_dso", lambda get: kpis.kpi_ar_dso(get("fact_ar_invoices"))),
        ("kpi_daily_revenue", lambda get: kpis.kpi_daily_revenue(get("stg_ar_invoices"))),
        ("kpi_payment_success", lambda get: kpis.kpi_payment_success(get("fact_payments"))),
        ("kpi_recon_daily", lambda get: kpis.kpi_recon_daily(get("stg_ar_invoices"))),
        ("ar_priority_scores", lambda get: features.ar_priority_scores(features.scoring_set(
            get("stg_ar_invoices"), features.ftr_invoice_risk(get("stg_ar_invoices"), run_date),
            get("dim_date").transform(features.ftr_seasonality), run_date))),
    ]


#: Facts written by date, with the text that names a row's partition.
PARTITIONED = {"fact_orders": "substr(date_key, 1, 6)", "fact_payments": "date_format(payment_date, 'yyyy-MM-dd')",
               "fact_sales": "date_format(month_date, 'yyyyMM')"}
REBALANCED = {"fact_orders"}
#: Hashed keys, as hexadecimal text, take half the room that the session's codec needs for them.
COMPRESSION = "zstd"


def daily_etl_run(spark, lake: Lake, root: str, run_date=RUN_DATE, fail_after: str | None = None) -> DataFrame:
    """Build every daily model for ``run_date``; returns (model_name, row_count).

    A run that stopped goes on after its last finished model; a run after a finished one
    builds everything anew in a folder of its own.  ``fail_after`` stops the run after the named model (for restart drills).
    """
    attempt = 1
    while _exists(spark, f"{root}/{as_date(run_date).isoformat()}/attempt={attempt}/_RUN_COMPLETE"):
        attempt += 1
    run_dir = f"{root}/{as_date(run_date).isoformat()}/attempt={attempt}"

    def path(name):
        return f"{run_dir}/{name}"

    def get(name):
        return spark.read.parquet(path(name)).drop("_part")
    for name, build in daily_models(spark, lake, run_date):
        if _exists(spark, f"{path(name)}/_SUCCESS"):
            continue
        with short_lived_shuffles(spark):
            if name in PARTITIONED:
                write_partitioned(build(get).withColumn("_part", F.expr(PARTITIONED[name])), path(name), "_part",
                                  rebalance=name not in REBALANCED, compression=COMPRESSION)
            else:
                build(get).write.mode("overwrite").parquet(path(name), compression=COMPRESSION)
        if fail_after == name:
            raise RuntimeError(f"stopped after {name}")
    checks = [quality.null_report(lake), quality.unique_checks(lake),
              quality.expression_rules(get("stg_sales_lines"), st.app_invoices_current(lake.app_invoices))]
    for i, c in enumerate(checks):
        c.write.mode("overwrite").parquet(f"{run_dir}/_tests/check_{i}")
    _touch(spark, f"{run_dir}/_RUN_COMPLETE")
    counts = [get(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model_name"), "row_count")
              for name, _ in daily_models(spark, lake, run_date)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def external_data_sync(spark, lake: Lake, root: str, as_of=dt.datetime(2025, 1, 1)) -> DataFrame:
    p = lake.api_payloads
    tables = {
        "explode_provinces": payloads.explode_provinces(p),
        "parse_indicators": payloads.parse_indicators(p),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    prov = spark.read.parquet(f"{root}/explode_provinces")
    ind = spark.read.parquet(f"{root}/parse_indicators")
    dims.dim_location(prov).write.mode("overwrite").parquet(f"{root}/dim_location")
    dims.macro_indicators(ind).write.mode("overwrite").parquet(f"{root}/macro_indicators")
    quality.freshness(lake, as_of).where(F.col("source") == "api_payloads").write.mode("overwrite").parquet(
        f"{root}/freshness")
    parts = [spark.read.parquet(f"{root}/{n}").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count")
        for n in ["explode_provinces", "parse_indicators", "dim_location", "macro_indicators"]]
    parts.append(payloads.count_invalid_payloads(p).select(F.lit("invalid_payloads").alias("table_name"),
                                                           F.col("invalid").alias("row_count")))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out


def ml_training_run(spark, lake: Lake, root: str) -> DataFrame:
    """Fit the anomaly forest and the forecasters, evaluate and save them under ``root``.

    There is one forecaster for the net cash flow (series 'all') and one for each tenant's collections.
    """
    fb = facts.bank_fact(lake)
    feats = stored(anomaly.anomaly_features(fb), "anomaly_features")
    scored, model_path = anomaly.train_and_score(spark, feats, model_path=f"{root}/isolation_forest")
    scaler = spark.read.parquet(f"{model_path}/scaler")
    q = anomaly.anomaly_quality(scored, anomaly.apply_scaler(feats, scaler, anomaly.FEATURES))
    q.write.mode("overwrite").parquet(f"{root}/isolation_forest_quality")
    series = features.cashflow_series(spark, lake)
    forecasting.fit_series(series.withColumn("series", F.lit("all"))).write.mode("overwrite").parquet(f"{root}/cashflow_model")
    collections_forecast.train_forecasters(st.app_payments_current(lake.app_payments), lake.code_maps, f"{root}/collections_forecasters")
    split = forecasting.temporal_split(series)
    naive = forecasting.forecast_metrics(split)
    hist = split.where(F.col("split") == "train").join(series, ["ds", "y"]).withColumn("series", F.lit("holdout"))
    fut = split.where(F.col("split") == "test").join(series, ["ds", "y"]).withColumn("series", F.lit("holdout"))
    pred = forecasting.forecast_series(hist, fut).join(fut.select("ds", "y"), "ds").withColumnRenamed("predicted", "yhat")
    model_err = forecasting.error_metrics(pred)
    a = q.select(F.lit("isolation_forest").alias("model_name"), F.col("rows").cast("bigint").alias("rows"),
                 F.col("quality_score").alias("metric"), F.lit("quality_score").alias("metric_name"))
    b = model_err.select(F.lit("cashflow_ridge").alias("model_name"), F.col("n").alias("rows"),
                         F.col("smape").alias("metric"), F.lit("holdout_smape").alias("metric_name"))
    c = naive.select(F.lit("cashflow_naive").alias("model_name"), F.col("n").alias("rows"),
                     F.col("smape").alias("metric"), F.lit("holdout_smape").alias("metric_name"))
    out = a.unionByName(b).unionByName(c)
    out.write.mode("overwrite").parquet(f"{root}/training_summary")
    return spark.read.parquet(f"{root}/training_summary")


def ml_predict_run(spark, lake: Lake, model_root: str, out_root: str, days: int = 7) -> DataFrame:
    """Score the last ``days`` of bank lines with the saved forest, write alerts and statistics, and
    forecast each active tenant's daily collections for the next 30 days with its saved model.

    A tenant without payments at training time has no model, and no forecast until the next training.
    """
    from ledgerlake.operators.iforest import IsolationForestModel, score_isolation_forest
    run_id = uuid.uuid4().hex[:12]
    fb = facts.bank_fact(lake)
    # rolling features look back over seven days with bookings, so they are built over more days than are scored
    feats = anomaly.anomaly_features(fb, days=days + 30)
    newest = feats.agg(F.max("txn_date").alias("_newest"))
    feats = feats.crossJoin(newest).where(F.col("txn_date") > F.date_sub("_newest", days)).drop("_newest")
    scaler = spark.read.parquet(f"{model_root}/isolation_forest/scaler")
    model = IsolationForestModel.from_json(spark.read.parquet(f"{model_root}/isolation_forest/trees").first()["model"])
    thr = spark.read.parquet(f"{model_root}/isolation_forest/threshold")
    scaled = anomaly.apply_scaler(feats, scaler, anomaly.FEATURES)
    scored = score_isolation_forest(scaled, model, "txn_id").crossJoin(thr).withColumn(
        "is_anomaly", F.col("anomaly_score") > F.col("threshold"))
    tenants = active_tenants(lake.app_invoices, lake.app_payments)
    alerts = anomaly.build_alerts(scored, fb, tenants, run_id)
    stats = anomaly.alert_statistics(scored, tenants, run_id)
    alerts.write.mode("append").parquet(f"{out_root}/alerts")
    stats.write.mode("append").parquet(f"{out_root}/statistics")
    fc = collections_forecast.predict_collections(spark, f"{model_root}/collections_forecasters", lake.code_maps, run_id).join(
        tenants.select("org_id").distinct(), "org_id", "left_semi")
    fc.write.mode("append").parquet(f"{out_root}/forecasts")

    def written(name, schema, run_col):
        rows = spark.read.schema(schema).parquet(f"{out_root}/{name}")
        return rows.where(F.col(run_col) == run_id).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows")
    out = written("alerts", alerts.schema, "detection_run_id").unionByName(
        written("statistics", stats.schema, "detection_run_id")).unionByName(written("forecasts", fc.schema, "prediction_run_id"))
    return out.withColumn("run_id", F.lit(run_id))


# ---------------------------------------------------------------- builders

def build_daily_etl_run(spark, data_dir: str, run_date=RUN_DATE) -> DataFrame:
    return daily_etl_run(spark, Lake(spark, data_dir), new_work_path(spark, "daily_etl"), run_date)


def build_external_data_sync(spark, data_dir: str) -> DataFrame:
    return external_data_sync(spark, Lake(spark, data_dir), new_work_path(spark, "external_data"))


def build_ml_training_run(spark, data_dir: str) -> DataFrame:
    return ml_training_run(spark, Lake(spark, data_dir), new_work_path(spark, "ml_models"))


def build_ml_predict_run(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    models = new_work_path(spark, "ml_models")
    ml_training_run(spark, lake, models)
    return ml_predict_run(spark, lake, models, new_work_path(spark, "ml_outputs"))
