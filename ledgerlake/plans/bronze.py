"""Bronze landing jobs: ingest raw feeds, combine snapshot files, extract
application rows changed in a time window, parse reference payloads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import lit_ts
from ledgerlake.session import new_work_path
from ledgerlake.sources import ingest, payloads
from ledgerlake.sources.tables import Lake, read_if_any, table_path

WINDOWS = "window_start timestamp, window_end timestamp, run string"
BANK_COLUMNS = ["booking_id", "booked_at", "amount", "indicator", "currency", "counterparty", "ingested_at",
                "ingested_year_month"]


def _land_and_read(spark, df: DataFrame, name: str, partition_col: str, path: str | None = None) -> DataFrame:
    path = path or new_work_path(spark, name)
    ingest.land_bronze(df, path, partition_col)
    # the declared schema keeps the type of the partition column
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def build_ingest_bank_txns(spark, data_dir: str, path: str | None = None) -> DataFrame:
    df = ingest.ingest_bank_txns(Lake(spark, data_dir).bank_txns)
    return _land_and_read(spark, df, "bronze_bank_txns", "ingested_year_month", path)


def build_ingest_shop_orders(spark, data_dir: str, path: str | None = None) -> DataFrame:
    lake = Lake(spark, data_dir)
    df = ingest.ingest_shop_orders(lake.shop_orders, lake.code_maps)
    staged = df.withColumn("ingest_month", F.date_format("ingested_at", "yyyyMM"))
    return _land_and_read(spark, staged, "bronze_shop_orders", "ingest_month", path).select(*df.columns)


def build_ingest_ar_invoices(spark, data_dir: str, path: str | None = None) -> DataFrame:
    df = ingest.ingest_ar_invoices(Lake(spark, data_dir).ar_invoices_raw)
    path = path or new_work_path(spark, "bronze_ar_invoices")
    df.write.mode("overwrite").parquet(f"{path}/rows")
    stored = spark.read.parquet(f"{path}/rows")
    ingest.bad_date_count(stored).write.mode("overwrite").parquet(f"{path}/bad_date_report")
    return stored


def build_combine_sales_snapshots(spark, data_dir: str, paths=None, out: str | None = None) -> DataFrame:
    """Combine snapshot files (by default the one table file) and land them by snapshot date."""
    paths = paths or [table_path(data_dir, "sales_snapshot")]
    df = ingest.combine_sales_snapshots(spark, paths)
    return _land_and_read(spark, df, "bronze_sales_snapshot", "snapshot_date", out)


def build_extract_app_window(spark, data_dir: str, start=None, end="2025-01-01 00:00:00",
                             out: str | None = None) -> DataFrame:
    """Rows of the four application tables changed in [start, end).

    Each table's full rows are landed in a folder of the run.  Once all tables are
    landed, a record in ``windows`` names the window and that folder, and the next
    window starts at its end; the first looks back seven days.  Rows in folders
    without a record come from runs that broke off, and :func:`landed_rows` skips them.
    """
    out = out or new_work_path(spark, "bronze_app_extract")
    if start is None:
        start = read_if_any(spark, f"{out}/windows", WINDOWS).agg(F.max("window_end")).first()[0]
    start, end = ingest.default_window(end, start)
    lake = Lake(spark, data_dir)
    run = uuid.uuid4().hex
    parts = []
    for name in ingest.APP_TABLES:
        rows = ingest.extract_window(lake.table(name), start, end)
        rows.write.parquet(f"{out}/{name}/run={run}")
        landed = spark.read.schema(rows.schema).parquet(f"{out}/{name}/run={run}")
        parts.append(landed.select(F.lit(name).alias("source"), "id", "org_id", "updated_at"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    done = spark.range(1).select(lit_ts(start).alias("window_start"), lit_ts(end).alias("window_end"), F.lit(run).alias("run"))
    done.coalesce(1).write.mode("append").parquet(f"{out}/windows")
    return result


def landed_rows(spark, out: str, table: str) -> DataFrame:
    """All rows of an application table that finished extracts have landed."""
    runs = [r["run"] for r in read_if_any(spark, f"{out}/windows", WINDOWS).select("run").collect()]  # one for each extract
    return spark.read.parquet(*[f"{out}/{table}/run={run}" for run in runs])


def build_explode_provinces(spark, data_dir: str) -> DataFrame:
    return payloads.explode_provinces(Lake(spark, data_dir).api_payloads)


def build_parse_indicators(spark, data_dir: str) -> DataFrame:
    return payloads.parse_indicators(Lake(spark, data_dir).api_payloads)
