"""Scheduled jobs: restart after a failure, rerun replaces, invalid payloads are counted."""

from __future__ import annotations

import glob
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.session import new_work_path
from ledgerlake.sources import payloads
from ledgerlake.sources.tables import Lake


@pytest.fixture(scope="module")
def small(sf001):
    path = os.path.join(os.path.dirname(sf001), "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 folder")
    return path


def _counts(df):
    return {r["model_name"]: r["row_count"] for r in df.collect()}


def test_daily_run_restart_equals_uninterrupted(spark, small):
    lake = Lake(spark, small)
    root = new_work_path(spark, "daily")
    with pytest.raises(RuntimeError):
        jobs.daily_etl_run(spark, lake, root, fail_after="fact_bank_txn")
    restarted = _counts(jobs.daily_etl_run(spark, lake, root))
    fresh = _counts(jobs.daily_etl_run(spark, lake, new_work_path(spark, "daily")))
    assert restarted == fresh and len(fresh) == 22
    again = _counts(jobs.daily_etl_run(spark, lake, root))   # a rerun replaces, never appends
    assert again == fresh


def test_daily_run_keeps_no_shuffle_files_of_finished_models(spark, small):
    def shuffles():
        return set(glob.glob(f"{spark.conf.get('spark.local.dir', tempfile.gettempdir())}/blockmgr-*/*/shuffle_*"))
    before = shuffles()
    with pytest.raises(RuntimeError):
        jobs.daily_etl_run(spark, Lake(spark, small), new_work_path(spark, "daily"), fail_after="stg_payments")
    end = time.monotonic() + 10  # executors remove the files a moment later
    while shuffles() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffles() - before
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_external_sync_counts_invalid_payloads(spark, small):
    lake = Lake(spark, small)
    out = {r["table_name"]: r["row_count"] for r in jobs.external_data_sync(spark, lake, new_work_path(spark, "ext")).collect()}
    invalid = payloads.count_invalid_payloads(lake.api_payloads).first()["invalid"]
    assert out["invalid_payloads"] == invalid and invalid >= 1
    prov = payloads.explode_provinces(lake.api_payloads)
    assert prov.groupBy("province_code", "district_code").count().where(F.col("count") > 1).count() == 0
    assert out["dim_location"] == prov.where(F.col("district_code").isNotNull()).select("district_code").distinct().count()
