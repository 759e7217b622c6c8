"""Payment schedule, statements, change extracts, churn and collections forecast: against plain loops, stated laws and held-out data."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import cash_planning, change_sync, churn
from ledgerlake.plans import staging as st
from ledgerlake.session import new_work_path
from ledgerlake.sources.ingest import APP_TABLES
from ledgerlake.sources.tables import Lake

D = dt.date
AS_OF = D(2025, 1, 1)


@pytest.fixture(params=["sf0.01", "odd"])
def lake(request, spark, sf001, odd_dir):
    return Lake(spark, sf001 if request.param == "sf0.01" else odd_dir)


def test_schedule_equals_a_loop_over_events(lake):
    bills, invoices = st.ap_bills_current(lake.ap_bills), st.app_invoices_current(lake.app_invoices)
    as_of = D(2024, 6, 1)
    got = {r["bill_id"]: r for r in cash_planning.supplier_payment_schedule(bills, invoices, as_of, {1: 1000, 2: Decimal("0.5")}).collect()}
    day = lambda r: max(r["due_date"] or as_of, as_of)
    events = defaultdict(list)
    for r in invoices.where("org_id IS NOT NULL AND remaining > 0 AND status IN ('posted', 'partial', 'overdue')").collect():
        events[r["org_id"]].append((day(r), 0, D.max, 0, r["remaining"]))
    for r in bills.where("org_id IS NOT NULL AND remaining > 0 AND status IN ('unpaid', 'posted', 'partial')").collect():
        events[r["org_id"]].append((day(r), 1, r["due_date"] or D.max, r["id"], -r["remaining"]))
    seen = 0
    for org, steps in events.items():
        cash = {1: Decimal(1000), 2: Decimal("0.5")}.get(org, Decimal(0))
        for when, is_bill, _, number, change in sorted(steps):
            cash += change
            if is_bill:
                seen += 1
                row = got[number]
                assert (row["pay_date"], row["amount"], row["balance_after"], row["is_covered"]) == (when, -change, cash, cash >= 0)
    assert seen == len(got) > 0


def test_statements_equal_a_loop_over_entries(lake):
    invoices, allocs, pays = st.app_invoices_current(lake.app_invoices), st.allocations_current(lake.payment_allocations), st.app_payments_current(lake.app_payments)
    rows = cash_planning.customer_statements(invoices, allocs, pays, lake.parties, AS_OF).orderBy("org_id", "customer_id", "month").collect()
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    known = {r["id"]: r for r in invoices.where("org_id IS NOT NULL AND customer_id IS NOT NULL AND status NOT IN ('draft', 'cancelled')").collect()}
    paid_on = {r["id"]: r["transaction_date"] for r in pays.collect()}
    for r in known.values():
        if r["issue_date"] < AS_OF:
            sums[r["org_id"], r["customer_id"], r["issue_date"].replace(day=1)][0] += r["total_amount"]
    for r in allocs.where("target = 'invoice'").collect():
        of, day = known.get(r["ar_invoice_id"]), paid_on.get(r["payment_id"])
        if of and day and day < AS_OF:
            sums[of["org_id"], of["customer_id"], day.replace(day=1)][1] += r["allocated_amount"]
    first = {}
    for org, customer, month in sums:
        first[org, customer] = min(month, first.get((org, customer), month))
    assert len(rows) == sum((2024 - m.year) * 12 + 13 - m.month for m in first.values())
    closing = defaultdict(Decimal)
    for r in rows:
        key = (r["org_id"], r["customer_id"])
        assert (r["invoiced"], r["paid"]) == tuple(sums.get((*key, r["month"]), (0, 0)))
        assert r["opening_balance"] == closing[key] and r["closing_balance"] == r["opening_balance"] + r["invoiced"] - r["paid"]
        closing[key] = r["closing_balance"]


def test_change_extracts_take_every_row_once(spark, lake, monkeypatch):
    end = dt.datetime(2025, 7, 1)
    tables = {name: lake.table(name) for name in APP_TABLES}

    def state(ends, breaks=()):
        sync = change_sync.ChangeSync(spark, new_work_path(spark, "sync"))
        for k, e in enumerate(ends):
            if k in breaks:  # the last table fails after the others have been landed and merged
                broken = tables | {APP_TABLES[-1]: tables[APP_TABLES[-1]].withColumn("status", F.raise_error(F.lit("stop")).cast("string"))}
                with pytest.raises(Exception, match="stop"):
                    sync.extract(broken, e - dt.timedelta(days=3))
            assert sync.extract(tables, e) and not sync.extract(tables, e)
        assert [r["run_end"] for r in sync.runs()] == list(ends)
        return {(n, r["id"]): (r["updated_at"], r["org_id"], r["landed_rows"]) for n in APP_TABLES for r in sync.current(n).collect()}

    want = {}
    for name, rows in tables.items():
        for r in rows.where(F.col("updated_at") < F.lit("2025-07-01").cast("timestamp")).select("id", "org_id", "updated_at").collect():
            at, org, n = want.get((name, r["id"]), (r["updated_at"], None, 0))
            if r["updated_at"] > at:
                at, org = r["updated_at"], None
            want[name, r["id"]] = (at, max([x for x in (org, r["org_id"] if r["updated_at"] == at else None) if x is not None], default=None), n + 1)
    assert state([dt.datetime(2024, 3, 1), end], breaks=(1,)) == want == state([end])


def log_loss(rows, risk) -> float:
    return -sum(math.log(risk(r) if r["label"] else 1 - risk(r)) for r in rows) / len(rows)


def test_churn_model_is_as_good_as_the_share_of_churners(spark, sf001):
    lake = Lake(spark, sf001)
    months = churn.purchase_months(st.stg_sales_lines(lake.sales_snapshot, st.load_code_maps(lake.code_maps)))
    before, cut = D(2024, 7, 1), D(2024, 10, 1)
    path = churn.train_churn(months, cut, new_work_path(spark, "churn"))
    scored = churn.score_churn(months, cut, path)
    rows = churn.with_label(scored, months, cut).collect()
    share = churn.with_label(churn.predictors(months, before), months, before).agg(F.avg("label")).first()[0]
    assert log_loss(rows, lambda r: r["churn_probability"]) <= 1.05 * log_loss(rows, lambda r: share)
    later = months.where(F.col("month_date") < cut)
    assert churn.score_churn(later, cut, path).exceptAll(scored).count() == 0 and scored.count() == later.select("customer_no").distinct().count()


def test_churn_predictors_and_labels(spark):
    rows = [(1, D(2024, 1, 1), 2.0, 1), (1, D(2024, 3, 1), 1.0, 1), (2, D(2024, 3, 1), 1.0, 3), (2, D(2024, 5, 1), 1.0, 1), (3, D(2024, 4, 1), 1.0, 1)]
    months = spark.createDataFrame(rows, "customer_no long, month_date date, qty double, lines long")
    got = {r["customer_no"]: r for r in churn.with_label(churn.predictors(months, D(2024, 4, 1)), months, D(2024, 4, 1)).collect()}
    assert {k: r["label"] for k, r in got.items()} == {1: 1.0, 2: 0.0}
    assert (got[1]["months_since_last"], got[1]["months_since_first"], got[1]["share_3"], got[1]["share_12"]) == (1, 3, 2 / 3, 2 / 3)
    assert got[2]["share_6"] == 1 and got[2]["last_purchase_month"] == D(2024, 3, 1)


def test_builders_return_their_columns(spark, sf001):
    small = os.path.join(os.path.dirname(sf001), "sf0.001")
    got = change_sync.build_app_change_sync(spark, small)
    assert got.columns == ["source", "id", "org_id", "updated_at", "landed_rows", "last_run_end"]
    assert got.groupBy("source", "id").count().where("count > 1").count() == 0
