"""Results of jobs on a few made-up rows, with the expected values written out."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.columns import parse_text_date
from ledgerlake.operators.lookups import assign_by_position
from ledgerlake.operators.matching import DayBand, RatioBand, band_join, mutual_best
from ledgerlake.plans import bronze, incremental, ledger, reconcile
from ledgerlake.plans.facts import bank_fact, payments, shipments
from ledgerlake.session import new_work_path
from ledgerlake.sources.tables import Lake, new_table, write_partitioned

D = dt.date


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_roll_up_leaves_documents_without_allocation(spark):
    applied = spark.createDataFrame([("applied", "invoice", 1, Decimal(60)), ("applied", "invoice", 2, Decimal(50)),
                                     ("rejected", "invoice", 3, Decimal(9))],
                                    "outcome string, target_kind string, target_id long, amount decimal(18,2)")
    docs = spark.createDataFrame([(1, 1, Decimal(100), Decimal(0), "posted"), (2, 1, Decimal(50), Decimal(0), "posted"),
                                  (3, 1, Decimal(100), Decimal(100), "paid")],
                                 "id long, org_id long, total_amount decimal(18,2), paid_amount decimal(18,2), status string")
    got = {r["id"]: (r["paid_amount"], r["status"]) for r in reconcile.roll_up_paid(applied, docs, "invoice").collect()}
    assert got == {1: (60, "partial"), 2: (50, "paid"), 3: (100, "paid")}


def test_text_dates_reject_trailing_text(spark):
    given = ["2024-03-05", "2024/03/05", " 2024-03-05 00:00:00", "2024-03-05x", "2024-13-05", "", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(given)], "k int, t string")
    got = [r["d"] for r in df.select("k", parse_text_date("t").alias("d")).orderBy("k").collect()]
    assert got == [D(2024, 3, 5)] * 3 + [None] * 4


def test_position_assignment_has_no_row_limit(spark):
    lookup = spark.range(100_002).select(F.col("id").alias("code"), (F.col("id") * 2).alias("value"))
    df = spark.createDataFrame([(0,), (100_001,), (100_002,)], "k long")
    assert rows(assign_by_position(df, "k", lookup, "code", ["value"])) == [(0, 0), (100_001, 200_002), (100_002, 0)]


def test_stored_table_after_a_failed_write_and_with_appends(spark):
    table = new_table(spark, "t", "k")
    first = spark.createDataFrame([(1,)], "k long")
    table.create(first)
    broken = spark.range(1).select(F.raise_error(F.lit("stop")).cast("long").alias("k"))
    for write in (table.merge, table.append):
        with pytest.raises(Exception, match="stop"):
            write(broken)
        assert rows(table.read()) == [(1,)]
    stored = set(spark.table(table.name).inputFiles())
    table.append(spark.createDataFrame([(2,)], "k long"))
    table.append(first.limit(0))
    assert stored < set(spark.table(table.name).inputFiles()) and rows(table.read()) == [(1,), (2,)]
    assert rows(table.merge(first)) == [(1,), (2,)]


def test_partitions_are_written_whole(spark):
    path = new_work_path(spark, "parts")
    write_partitioned(spark.range(100).select("id", (F.col("id") % 3).alias("day")), path, "day")
    back = spark.read.parquet(path)
    assert back.count() == 100 and {r["day"] for r in back.select("day").distinct().collect()} == {0, 1, 2}


def test_extract_goes_on_where_it_ended(spark, sf001):
    out = new_work_path(spark, "extract")
    one = bronze.build_extract_app_window(spark, sf001, start="2024-06-01 00:00:00", end="2024-06-10 12:00:00", out=out)
    two = bronze.build_extract_app_window(spark, sf001, end="2024-06-10 18:00:00", out=out)
    assert one.agg(F.max("updated_at") < "2024-06-10 12:00:00").first()[0]
    windows = rows(spark.read.parquet(f"{out}/windows"))
    assert windows[1][0] == windows[0][1] == dt.datetime(2024, 6, 10, 12)
    assert one.count() > 0 and two.where("updated_at < '2024-06-10 12:00:00'").count() == 0
    spark.read.parquet(f"{out}/app_invoices").drop("run").write.parquet(f"{out}/app_invoices/run=broken-off")
    taken = one.unionByName(two).where("source = 'app_invoices'").count()
    assert bronze.landed_rows(spark, out, "app_invoices").count() == taken


def test_order_payment_pairs(spark):
    lines = spark.createDataFrame([("000000007", "SP1", D(2024, 5, 1), 60.0), ("000000007", "SP1", D(2024, 5, 1), 40.0), ("000000007", "SP2", D(2024, 5, 1), 1.0)],
                                  "customer_code string, product_code string, month_date date, revenue double")
    pay = spark.createDataFrame([(1, 7, "SP1", D(2024, 5, 9), True, 100.0), (2, 7, "SP1", D(2024, 5, 3), True, 130.0), (3, 7, "SP2", D(2024, 6, 30), True, 1.0),
                                 (4, 8, "SP1", D(2024, 5, 1), True, 100.0), (5, 7, "SP1", D(2024, 5, 1), False, 100.0), (6, 7, "SP1", D(2024, 5, 1), True, None),
                                 (7, 7, "SP1", D(2024, 4, 28), True, 90.0)],
                                "payment_id long, customer_no long, product_id string, payment_date date, is_successful boolean, amount_vnd double")
    got = reconcile.link_order_payment(lines, pay).select("product_code", "payment_id", "days_apart", "score")
    assert rows(got) == [("SP1", 7, 3, 100)]


def test_order_shipment_pairs_equal_ranking_of_all_candidates(spark, sf001):
    lake = Lake(spark, sf001)
    pay, ship = payments(lake), shipments(lake)
    got = rows(reconcile.link_order_shipment(pay, ship).select("order_id", "shipment_id", "confidence"))
    orders = pay.where("amount_vnd > 0 AND order_date IS NOT NULL").selectExpr(
        "payment_id order_id", "customer_no o", "order_date", "amount_vnd a")
    sent = ship.where("delivery_status <> 'cancelled'").join(
        pay.selectExpr("payment_id shipment_id", "amount_vnd b"), "shipment_id").selectExpr("shipment_id", "customer_no s", "ship_date", "b")
    pairs = band_join(orders, sent, bands=[DayBand("order_date", "ship_date", 0, 7), RatioBand("a", "b", 0.2)]).selectExpr(
        "*", "datediff(ship_date, order_date) gap", """double(CASE WHEN o = s AND order_id = shipment_id THEN 0.95
        WHEN o = s AND ship_date = order_date THEN 0.85 WHEN o = s THEN 0.75
        WHEN abs(b - a) / a <= 0.05 AND ship_date = order_date THEN 0.55 ELSE 0.35 END) confidence""")
    keep = F.expr("_rank_l = 1 AND _rank_r = 1 OR _rank_l = 2 AND confidence >= 0.75")
    best = mutual_best(pairs, "order_id", "shipment_id", [F.desc("confidence"), "gap", "shipment_id"],
                       [F.desc("confidence"), "gap", "order_id"], keep=keep)
    assert got == rows(best.select("order_id", "shipment_id", "confidence")) and got


def test_column_types_of_reports(spark, sf001):
    for build in (ledger.build_aging_buckets_ar, ledger.build_aging_buckets_ap):
        assert dict(build(spark, sf001).dtypes)["amount"] == "decimal(28,2)"
    assert dict(bronze.build_ingest_bank_txns(spark, sf001).dtypes)["ingested_year_month"] == "string"


def test_merge_and_new_keys(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    new = spark.createDataFrame([(2, "c"), (3, "d")], "k long, v string")
    assert rows(incremental.merge_by_key(old, new, "k")) == [(1, "a"), (2, "c"), (3, "d")]
    assert rows(incremental.append_new_keys(old, new, "k")) == [(3, "d")]
    assert rows(incremental.after_max(new, old, "k")) == [(3, "d")]
    assert rows(incremental.replace_window(old, new, F.col("k") == 1)) == [(2, "b"), (2, "c"), (3, "d")]
