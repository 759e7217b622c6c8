"""Continuous ingest of bank statement lines with Structured Streaming.

New statement files in a folder are read as a stream with the declared
schema.  Each micro-batch is cleaned like the batch staging model and
merged into a bronze table keyed by booking: rows whose booking_id is
already stored are dropped (an anti join against the table, so duplicates
are removed across micro-batches without an ever-growing state store).

Each micro-batch writes its own ``batch_id=N`` folder (partitioned by
booking month) with overwrite, and
the stream keeps its offsets in a checkpoint folder: a restarted query
replays an unfinished batch into the same folder and resumes after the last
committed one, so nothing is lost or counted twice.  Daily inflow/outflow
totals are an aggregate over the bronze table, equal to the batch result
however the input was split into files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans.staging import stg_bank_txns
from ledgerlake.sources.schemas import BANK_TXNS

BRONZE_COLUMNS = ["txn_id", "txn_ts", "txn_date", "account_id", "currency", "direction", "amount_vnd",
                  "counterparty_name", "ingested_at"]


def _stored(spark: SparkSession, bronze_path: str, below_batch: int) -> DataFrame | None:
    """Committed earlier micro-batches (``batch_id=N/_SUCCESS`` present, N below this batch)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(bronze_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    keep = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("batch_id="):
            continue
        done = fs.exists(jvm.org.apache.hadoop.fs.Path(f"{bronze_path}/{name}/_SUCCESS"))
        if int(name.split("=")[1]) < below_batch and done:
            keep.append(f"{bronze_path}/{name}")
    if not keep:
        return None
    return spark.read.option("basePath", bronze_path).parquet(*keep)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, fx: DataFrame, bronze_path: str) -> None:
    """Clean one micro-batch and add the bookings not yet stored.

    Bronze is partitioned by booking month inside each batch folder.  A
    repeated delivery of a booking has the same booking time, so the anti
    join only needs the stored months that occur in this batch; their list,
    bounded by the calendar, keeps Spark from reading any other month.
    """
    cleaned = stg_bank_txns(batch, fx)
    ingested = batch.groupBy(F.col("booking_id").alias("txn_id")).agg(F.min("ingested_at").alias("ingested_at"))
    cleaned = cleaned.join(ingested, "txn_id", "left").select(*BRONZE_COLUMNS)
    month = F.coalesce(F.date_format("txn_date", "yyyyMM"), F.lit("none"))
    cleaned = cleaned.withColumn("txn_month", month)
    stored = _stored(spark, bronze_path, batch_id)
    if stored is not None:
        # months of the raw rows hold those of the cleaned ones and need no cleaning
        raw = batch.select(F.to_date("bookg_dt_tm_gmt").alias("txn_date")).select(month.alias("txn_month"))
        months = [row["txn_month"] for row in raw.distinct().collect()]
        seen = stored.where(F.col("txn_month").cast("string").isin(months)).select("txn_id")
        cleaned = cleaned.join(seen, "txn_id", "left_anti")
    cleaned.write.mode("overwrite").partitionBy("txn_month").parquet(f"{bronze_path}/batch_id={batch_id}")


def start_bank_stream(spark: SparkSession, source_dir: str, fx: DataFrame, bronze_path: str, checkpoint: str,
                      files_per_trigger: int = 1, available_now: bool = True):
    """Start the ingest query; with ``available_now`` it processes what is there and stops."""
    stream = (spark.readStream.schema(BANK_TXNS).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(source_dir))
    fx_local = fx.cache()

    def process(batch_df, batch_id):
        merge_batch(spark, batch_df, batch_id, fx_local, bronze_path)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_totals(bronze: DataFrame) -> DataFrame:
    """One row per booking day: distinct bookings, inflow and outflow (positive) in VND."""
    rows = bronze.where(F.col("txn_date").isNotNull())
    valid = F.col("amount_vnd").isNotNull() & F.col("direction").isNotNull()
    return rows.groupBy("txn_date").agg(
        F.count_distinct("txn_id").alias("txn_count"),
        F.coalesce(F.sum(F.when(valid & (F.col("direction") == "in"), F.abs("amount_vnd"))), F.lit(0.0))
        .alias("inflow_vnd"),
        F.coalesce(F.sum(F.when(valid & (F.col("direction") == "out"), F.abs("amount_vnd"))), F.lit(0.0))
        .alias("outflow_vnd"))


def run_bank_stream(spark: SparkSession, source_dir: str, fx: DataFrame, work_dir: str) -> DataFrame:
    """Run the stream over everything in ``source_dir`` and return the daily totals."""
    bronze = f"{work_dir}/bronze"
    q = start_bank_stream(spark, source_dir, fx, bronze, f"{work_dir}/checkpoint")
    q.awaitTermination()
    return daily_totals(spark.read.parquet(bronze).select(*BRONZE_COLUMNS))
