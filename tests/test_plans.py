"""Physical plans keep the shapes that scale: no nested-loop or cartesian joins in the
reconciliation jobs, and scans that read only the columns a job uses."""

from __future__ import annotations

import re

import pytest

from ledgerlake.plans import facts, reconcile, staging


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [reconcile.build_link_bank_payment, reconcile.build_link_order_payment,
                                   reconcile.build_link_order_shipment, reconcile.build_auto_match])
def test_band_joins_are_equi_joins(spark, sf001, build):
    plan = _plan(build(spark, sf001))
    assert "CartesianProduct" not in plan
    for line in plan.split("\n"):
        if "BroadcastNestedLoopJoin" in line:
            # only the one-row flag of the fallback window may be joined this way
            assert build is reconcile.build_auto_match


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(facts.build_fact_ar_invoices(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan) or re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    scan = [s for s in schemas if "doc_id" in s]
    assert scan, plan
    assert "business_code" not in scan[0] and "document_create_date" not in scan[0]


def test_seed_lookups_are_broadcast(spark, sf001):
    plan = _plan(staging.build_stg_payments(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 3


def test_order_dedup_keeps_column_pruning(spark, sf001):
    plan = _plan(staging.build_stg_payments(spark, sf001))
    scans = [s for s in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "order_id" in s]
    assert scans and all("shipping_address" not in s and "tracking_number" not in s for s in scans)
