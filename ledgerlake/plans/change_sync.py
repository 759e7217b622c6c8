"""Stored copies of the application's tables, kept current by extracts that each start where the last one ended.

A run lands the changed rows of every table, merges them into a new copy of the current rows, and
then writes one record with its end and its folder.  Only folders named in a record are ever
read, so a run that breaks off leaves nothing behind, and its rows are taken by the next run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import lit_ts
from ledgerlake.session import new_work_path
from ledgerlake.sources.ingest import APP_TABLES
from ledgerlake.sources.tables import Lake, read_if_any

RUN_ENDS = (dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 7, 1))
RECORD = "run_start timestamp, run_end timestamp, run string"


class ChangeSync:
    """The copies under one folder: ``runs`` (records), ``landed`` (rows taken, by run and table) and ``current``."""

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def runs(self) -> list:
        """Records of all finished runs, oldest first."""
        return read_if_any(self.spark, f"{self.root}/runs", RECORD).orderBy("run_end").collect()  # one row a run

    def current(self, table: str, run: str | None = None) -> DataFrame:
        """Newest version of every row taken so far, with ``landed_rows`` and ``last_run_end``."""
        return self.spark.read.parquet(f"{self.root}/current/{run or self.runs()[-1]['run']}/{table}")

    def extract(self, tables: dict[str, DataFrame], end: dt.datetime) -> bool:
        """Take the rows changed since the last run and before ``end``; False if a run has come as far already."""
        done = self.runs()
        if done and end <= done[-1]["run_end"]:
            return False
        start, run = (done[-1]["run_end"] if done else None), uuid.uuid4().hex
        for name, rows in tables.items():
            taken = rows.where(F.col("updated_at") < lit_ts(end))
            if start is not None:
                taken = taken.where(F.col("updated_at") >= lit_ts(start))
            taken.write.parquet(f"{self.root}/landed/{run}/{name}")
            landed = self.spark.read.schema(rows.schema).parquet(f"{self.root}/landed/{run}/{name}")
            versions = landed.withColumns({"landed_rows": F.lit(1).cast("long"), "last_run_end": lit_ts(end)})
            if done:
                versions = self.current(name, done[-1]["run"]).unionByName(versions)
            _newest(versions).write.parquet(f"{self.root}/current/{run}/{name}")
        record = self.spark.createDataFrame([(start, end, run)], RECORD).coalesce(1)
        record.write.mode("append").parquet(f"{self.root}/runs")
        return True


def _newest(versions: DataFrame) -> DataFrame:
    """The newest version of each id; of equally new ones that with the greatest tenant, then the greatest values."""
    others = [c for c in versions.columns if c not in ("id", "updated_at", "org_id", "landed_rows")]
    best = F.max(F.struct("updated_at", "org_id", *others)).alias("row")
    return versions.groupBy("id").agg(best, F.sum("landed_rows").alias("landed_rows")).select("id", "row.*", "landed_rows")


def build_app_change_sync(spark, data_dir: str, run_ends: Sequence[dt.datetime] = RUN_ENDS, root: str | None = None) -> DataFrame:
    """Run the extracts up to each of ``run_ends`` that isn't reached yet, and list the stored rows of all tables."""
    lake, sync = Lake(spark, data_dir), ChangeSync(spark, root or new_work_path(spark, "app_change_sync"))
    for end in run_ends:
        sync.extract({name: lake.table(name) for name in APP_TABLES}, end)
    run = sync.runs()[-1]["run"]
    parts = [sync.current(name, run).select(F.lit(name).alias("source"), "id", "org_id", "updated_at", "landed_rows", "last_run_end") for name in APP_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
