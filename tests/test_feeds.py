"""Statement files, orders followed to the bank, and freshness of sources: written-out rows and stated laws.  All rows are made up."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import quality, reconcile
from ledgerlake.plans import staging as st
from ledgerlake.plans.facts import bank_fact, payments, shipments
from ledgerlake.session import new_work_path
from ledgerlake.sources import statements
from ledgerlake.sources.tables import Lake

HEADER = "booking_id,booked_at,amount,currency,counterparty,remittance"
GOOD = "2024-01-05 10:00:00"


def test_csv_records():
    text = '﻿a,b\r\n\r\n"x, ""y""\nz",1\n""\n c , "d"\n"e"f,\r\n,\n"open,1\n2,3\n'
    assert list(statements.csv_records(text)) == [["a", "b"], ['x, "y"\nz', "1"], [""], [" c ", ' "d"'], ["ef", ""], ["", ""], None]
    assert list(statements.csv_records("")) == list(statements.csv_records("﻿\n\n")) == []
    assert list(statements.csv_records("a,b")) == [["a", "b"]] and list(statements.csv_records("a,")) == [["a", ""]]


def test_statement_records_and_their_errors(spark):
    files = [(2, 1, f"{HEADER}\nB1,{GOOD},-5.50,VND, Shop ,x\n,{GOOD},1,VND,,\nB2,05/01/2024,1,VND,,\nB3,2024-13-05 10:00:00,1,VND,,\nB4,{GOOD},\"1,000\",VND,,\nB5,{GOOD},N/A,,,\nB6,{GOOD}\n"),
             (1, 1, f"AMOUNT,Booking_ID,booked_at\r\n7,B1,{GOOD}\r\n8,B7,{GOOD}\r\n8,B7,{GOOD}\r\n\"open,B8,{GOOD}\r\n9,B9,{GOOD}\r\n"),
             (3, 2, HEADER), (4, 2, ""), (5, 3, f"{HEADER}\nB5,{GOOD},3,VND,,\n")]
    rows = [(f, "x.csv", dt.datetime(2024, 1, day), text) for f, day, text in files]
    got = statements.import_statements(spark.createDataFrame(rows, "file_id long, file_name string, received_at timestamp, content string"))
    assert {(r["file_id"], r["record_no"]): (r["booking_id"], r["amount"], r["error"]) for r in got.collect()} == {
        (2, 1): ("B1", -5.5, "repeated"), (2, 2): (None, 1.0, "bad_id"), (2, 3): ("B2", 1.0, "bad_time"), (2, 4): ("B3", 1.0, "bad_time"), (2, 5): ("B4", None, "bad_amount"),
        (2, 6): ("B5", None, "bad_amount"), (2, 7): (None, None, "field_count"), (1, 1): ("B1", 7.0, None), (1, 2): ("B7", 8.0, None), (1, 3): ("B7", 8.0, "repeated"),
        (1, 4): (None, None, "field_count"), (5, 1): ("B5", 3.0, None)}
    assert got.where("file_id = 2 AND record_no = 1").select("counterparty", "currency", "booked_at").first() == ("Shop", "VND", dt.datetime(2024, 1, 5, 10))


def test_accepted_and_rejected_statements_are_all_records(spark, sf001):
    path = new_work_path(spark, "statements")
    rows = statements.build_statement_file_import(spark, sf001, path)
    records = sum(max(0, len(list(statements.csv_records(r["content"]))) - 1) for r in Lake(spark, sf001).statement_files.collect())
    accepted, rejected = (spark.read.parquet(f"{path}/{x}") for x in ("accepted", "rejected"))
    assert rows.columns == statements.COLUMNS and rows.count() == records == accepted.count() + rejected.count() and rejected.count() > 0
    assert accepted.select("booking_id").distinct().count() == accepted.count()


@pytest.mark.parametrize("name", ["sf001", "odd_dir"])
def test_orders_are_followed_to_the_bank(spark, request, name):
    lake = Lake(spark, request.getfixturevalue(name))
    maps = st.load_code_maps(lake.code_maps)
    got = reconcile.order_to_cash(lake.shop_orders, maps, lake.fx_rates, bank_fact(lake)).cache()
    pay = payments(lake)
    assert got.count() == pay.count() == got.select("order_no").distinct().count()
    same = got.join(pay.select(F.col("payment_id").alias("order_no"), "status", F.col("amount_vnd").alias("paid")), "order_no")
    assert same.where("NOT (payment_status <=> status) OR NOT (amount_vnd <=> paid)").count() == 0
    banked = got.where("bank_txn_id IS NOT NULL")
    assert banked.count() == banked.select("bank_txn_id").distinct().count() > 0
    assert got.where("gap = 'PAID_UNBANKED' AND (bank_txn_id IS NOT NULL OR ship_date IS NULL)").count() == 0
    assert got.where("gap IS NULL AND paid_date IS NOT NULL AND bank_txn_id IS NULL").count() == 0
    if name == "sf001":
        delivered = shipments(lake).where("delivery_status = 'delivered'").select(F.col("shipment_id").alias("payment_id"))
        assert got.where("gap = 'DELIVERED_UNPAID'").count() == pay.join(delivered, "payment_id").where("status NOT IN ('paid', 'refunded')").count()


def test_freshness(spark):
    at = lambda *days: [(dt.datetime(2024, 5, d, 12),) for d in days]
    tables = {"bank_txns": ("ingested_at", at(1, 9)), "shop_orders": ("ingested_at", at(7)), "app_invoices": ("updated_at", at(6, 12)), "api_payloads": ("fetched_at", [])}
    lake = SimpleNamespace(table=lambda t: spark.createDataFrame(tables[t][1], f"{tables[t][0]} timestamp"))
    ages = lambda *as_of: {r["source"]: (r["age_days"], r["status"]) for r in quality.freshness(lake, *as_of).collect()}
    assert ages() == {"bank_txns": (3, "CRITICAL"), "shop_orders": (5, "CRITICAL"), "app_invoices": (0, "OK"), "api_payloads": (None, "CRITICAL")}
    assert ages(dt.datetime(2024, 5, 9, 11)) == {"bank_txns": (7, "CRITICAL"), "shop_orders": (1, "OK"), "app_invoices": (2, "WARN"), "api_payloads": (None, "CRITICAL")}
