"""Model-level tests on micro fixtures and invariants on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from ledgerlake.plans import dims, features, ledger, reconcile
from ledgerlake.plans.facts import bank_fact, payments
from ledgerlake.sources.tables import Lake, new_table

D = dt.date


def _inv(spark, rows):
    return spark.createDataFrame(
        [(i, org, "INV", 10, issue, due, Decimal(total), Decimal(paid) if paid is not None else None, status)
         for i, org, issue, due, total, paid, status in rows],
        "id long, org_id long, invoice_no string, customer_id long, issue_date date, due_date date, "
        "total_amount decimal(18,2), paid_amount decimal(18,2), status string").withColumn(
        "remaining", F.col("total_amount") - F.coalesce(F.col("paid_amount"), F.lit(0)))


def test_aging_bucket_borders(spark):
    as_of = D(2025, 1, 1)
    days = [0, 30, 31, 60, 61, 90, 91, -5]
    rows = [(i, 1, D(2024, 1, 1), as_of - dt.timedelta(days=d), "100.00", None, "posted") for i, d in enumerate(days)]
    rows += [(100, 1, D(2024, 1, 1), None, "100.00", None, "posted"),        # no due date: excluded
             (101, 1, D(2024, 1, 1), D(2024, 1, 1), "100.00", "100.00", "posted"),  # fully paid
             (102, 2, D(2024, 1, 1), D(2024, 1, 1), "100.00", None, "posted")]    # other tenant
    b = ledger.aging_buckets(_inv(spark, rows), ledger.AR_OPEN_STATUSES, as_of, "invoice_count", 1)
    got = {r["bucket"]: r["invoice_count"] for r in b.collect()}
    assert got == {"not_due": 1, "0-30": 2, "31-60": 2, "61-90": 2, ">90": 1}
    assert abs(sum(r["pct_of_total"] for r in b.collect()) - 100.0) < 0.05


def test_aging_buckets_empty_tenant_has_five_zero_rows(spark):
    b = ledger.aging_buckets(_inv(spark, [(1, 1, D(2024, 1, 1), D(2024, 1, 1), "5.00", None, "posted")]),
                             ledger.AR_OPEN_STATUSES, D(2025, 1, 1), "invoice_count", 9).collect()
    assert len(b) == 5 and all(r["invoice_count"] == 0 and r["pct_of_total"] == 0.0 for r in b)


def _pay_rows(spark, rows):
    return spark.createDataFrame(rows, "customer_no long, payment_date date, method string, amount_vnd double").withColumn(
        "is_successful", F.lit(True))


def test_payment_pattern_matches_pandas(spark):
    rows = [(1, D(2024, 1, 1), "cash", 10.0), (1, D(2024, 1, 1), "card", 20.0), (1, D(2024, 1, 5), "card", 30.0),
            (1, D(2024, 2, 1), "cash", 40.0), (2, D(2024, 1, 1), "cod", 5.0), (3, D(2024, 1, 1), "cash", 1.0),
            (3, D(2024, 1, 3), "cash", 1.0)]
    got = {r["customer_no"]: r for r in features.ftr_payment_pattern(_pay_rows(spark, rows)).collect()}
    pdf = pd.DataFrame(rows, columns=["c", "d", "m", "a"]).sort_values(["c", "d"])
    for c, g in pdf.groupby("c"):
        gaps = pd.to_datetime(g["d"]).diff().dt.days.dropna()
        r = got[c]
        assert r["payment_count"] == len(g)
        assert r["preferred_method"] == sorted(g["m"])[0]
        if len(gaps) == 0:
            assert r["avg_gap_days"] is None and r["min_gap_days"] is None
        else:
            assert abs(r["avg_gap_days"] - gaps.mean()) < 1e-9
            assert r["min_gap_days"] == gaps.min() and r["max_gap_days"] == gaps.max()
            if len(gaps) >= 2:
                assert abs(r["stddev_gap_days"] - gaps.std(ddof=1)) < 1e-9
            else:
                assert r["stddev_gap_days"] is None


def test_preferred_method_mode_tie_goes_alphabetical(spark):
    rows = [(1, D(2024, 1, 1), "cash", 1.0), (1, D(2024, 1, 2), "card", 1.0), (1, D(2024, 1, 3), "cash", 1.0),
            (1, D(2024, 1, 4), "card", 1.0)]
    r = features.preferred_method_mode(_pay_rows(spark, rows)).first()
    assert r["preferred_method"] == "card" and r["method_count"] == 2 and r["method_share"] == 0.5


def test_dense_rank_from_distinct_values(spark):
    df = spark.createDataFrame([(1, 50), (2, 70), (3, 50), (4, 10)], "id long, s int")
    ranks = dict(df.join(features.dense_rank_desc(df, "s", "r"), "s").select("id", "r").collect())
    assert ranks == {2: 1, 1: 2, 3: 2, 4: 3}


def test_scd2_versions_never_overlap(spark):
    snap1 = spark.createDataFrame([("A", 1), ("B", 1)], "customer_code string, n long")
    snap2 = spark.createDataFrame([("A", 2), ("B", 1), ("C", 1)], "customer_code string, n long")
    v1 = dims.scd2_merge(None, snap1, "customer_code", ["n"], D(2024, 1, 1))
    v2 = dims.scd2_merge(v1, snap2, "customer_code", ["n"], D(2024, 4, 1))
    rows = v2.collect()
    cur = [r for r in rows if r["is_current"]]
    assert sorted(r["customer_code"] for r in cur) == ["A", "B", "C"]
    a = sorted((r for r in rows if r["customer_code"] == "A"), key=lambda r: r["version"])
    assert [r["version"] for r in a] == [1, 2] and a[0]["effective_to"] == D(2024, 4, 1) and not a[0]["is_current"]
    again = dims.scd2_merge(v2, snap2, "customer_code", ["n"], D(2024, 7, 1))
    assert again.count() == v2.count()   # unchanged attributes open no version


def test_allocation_fold_matches_sequential(spark):
    pays = spark.createDataFrame([(1, 1, Decimal("100.00")), (2, 1, Decimal("50.00"))], "id long, org_id long, amount decimal(18,2)")
    inv = spark.createDataFrame([(10, 1, "posted", Decimal("80.00")), (11, 1, "draft", Decimal("80.00")),
                                 (12, 2, "posted", Decimal("80.00"))],
                                "id long, org_id long, status string, total_amount decimal(18,2)")
    bills = spark.createDataFrame([], "id long, org_id long, status string, total_amount decimal(18,2)")
    allocs = spark.createDataFrame([
        (1, 1, 1, 10, None, Decimal("60.00"), "invoice"), (2, 1, 1, 10, None, Decimal("30.00"), "invoice"),
        (3, 1, 2, 10, None, Decimal("20.00"), "invoice"), (4, 1, 1, 11, None, Decimal("5.00"), "invoice"),
        (5, 1, 1, 12, None, Decimal("5.00"), "invoice"), (6, 1, 9, 10, None, Decimal("5.00"), "invoice"),
        (7, 1, 1, 10, 3, Decimal("5.00"), "invalid"), (8, 1, 1, None, None, Decimal("5.00"), "invalid"),
        (9, 1, 1, 99, None, Decimal("5.00"), "invoice")],
        "id long, org_id long, payment_id long, ar_invoice_id long, ap_bill_id long, allocated_amount decimal(18,2), "
        "target string")
    out = {r["allocation_id"]: (r["outcome"], r["reason"], r["new_paid"])
           for r in reconcile.allocate_payments(allocs, pays, inv, bills).collect()}
    assert out[1] == ("applied", None, Decimal("60.00"))
    assert out[2] == ("rejected", "exceeds_document", None)    # 60 + 30 > 80 on the invoice
    assert out[3] == ("applied", None, Decimal("80.00"))
    assert out[4][1] == "draft_or_cancelled" and out[5][1] == "tenant_mismatch"
    assert out[6][1] == "unknown_payment" and out[7][1] == "both_targets" and out[8][1] == "no_target"
    assert out[9][1] == "unknown_target"


def test_one_fold_takes_many_groups_of_allocations():
    columns = ["allocation_id", "payment_id", "target_kind", "target_id", "amount", "pay_cap", "doc_cap"]
    # payments 1 and 2 have nothing in common; the totals of both go on into the second batch
    batches = [pd.DataFrame([(1, 1, "invoice", 10, 60, 100, 80), (2, 2, "bill", 10, 40, 50, 90)], columns=columns),
               pd.DataFrame([(3, 1, "invoice", 10, 30, 100, 80), (4, 2, "bill", 11, 20, 50, 90), (5, 1, "bill", 12, 40, 100, 90)], columns=columns)]
    reasons = [r for part in reconcile._fold_allocations(iter(batches)) for r in part["reason"]]
    assert reasons == [None, None, "exceeds_document", "exceeds_payment", None]


def test_link_bank_payment_invariants(spark, sf001):
    lake = Lake(spark, sf001)
    fb = bank_fact(lake)
    links = reconcile.link_bank_payment(fb, payments(lake)).cache()
    inflows = reconcile.bank_inflows(fb).count()
    assert links.count() == inflows
    matched = links.where(F.col("match_confidence") != "UNMATCHED")
    assert matched.select("bank_txn_id").distinct().count() == matched.count()
    assert matched.select("payment_id").distinct().count() == matched.count()
    assert matched.where(F.col("total_score") < 30).count() == 0


def test_merge_leaves_other_partitions_alone(spark):
    t = new_table(spark, "t", "k")
    assert not t.exists()
    t.create(spark.range(500).select(F.col("id").alias("k"), F.lit("a").alias("v")))
    files = set(spark.table(t.name).inputFiles())
    t.merge(spark.createDataFrame([(7, "b"), (7, "c"), (None, "d")], "k long, v string"))
    kept = set(spark.table(t.name).inputFiles()) & files
    assert t.read().count() == 502 and {r["v"] for r in t.read().where("k = 7").collect()} == {"b", "c"}
    assert len(files) - 2 <= len(kept) < len(files)
    t.merge(t.read().limit(0))
    t.merge(spark.createDataFrame([(None, "e")], "k long, v string"))
    assert [r["v"] for r in t.read().where("k IS NULL").collect()] == ["e"]


def test_connected_components_chain_and_islands(spark):
    edges = spark.createDataFrame([("p:1", "i:1"), ("p:2", "i:1"), ("p:2", "i:2"), ("p:3", "i:2"), ("p:9", "b:9")],
                                  "a string, b string")
    labels = {r["node"]: r["label"] for r in reconcile.connected_components(edges, "a", "b").collect()}
    chain = {labels[n] for n in ["p:1", "i:1", "p:2", "i:2", "p:3"]}
    assert len(chain) == 1 and labels["p:9"] == labels["b:9"] != next(iter(chain))


def test_allocation_apply_equals_global_sequential_fold(spark, sf001):
    from ledgerlake.plans import staging as st
    lake = Lake(spark, sf001)
    inv, bills = st.app_invoices_current(lake.app_invoices), st.ap_bills_current(lake.ap_bills)
    pays, allocs = st.app_payments_current(lake.app_payments), st.allocations_current(lake.payment_allocations)
    got = reconcile.allocate_payments(allocs, pays, inv, bills).toPandas().sort_values("allocation_id")
    pay_amt = {r["id"]: r["amount"] for r in pays.select("id", "amount").collect()}
    doc = {("invoice", r["id"]): r["total_amount"] for r in inv.select("id", "total_amount").collect()}
    doc.update({("bill", r["id"]): r["total_amount"] for r in bills.select("id", "total_amount").collect()})
    static = {"both_targets", "no_target", "unknown_payment", "unknown_target", "tenant_mismatch", "draft_or_cancelled"}
    ps, ds = {}, {}
    for row in got.itertuples():
        if row.reason in static:
            continue
        d = (row.target_kind, row.target_id)
        if ps.get(row.payment_id, 0) + row.amount > pay_amt[row.payment_id]:
            expected = "exceeds_payment"
        elif ds.get(d, 0) + row.amount > doc[d]:
            expected = "exceeds_document"
        else:
            expected = None
            ps[row.payment_id] = ps.get(row.payment_id, 0) + row.amount
            ds[d] = ds.get(d, 0) + row.amount
            assert row.new_paid == ds[d]
        assert (row.reason if isinstance(row.reason, str) else None) == expected, row
