"""Reports, checks, features and stored tables: results on made-up rows, and incremental runs against one full run."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import dims, facts, features, incremental, ledger, quality, reconcile, staging

D = dt.date
AS_OF = D(2025, 1, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# ---------------------------------------------------------------- ledger reports

INVOICE = "id long, org_id long, customer_id long, invoice_no string, issue_date date, due_date date, total_amount decimal(18,2), " \
          "paid_amount decimal(18,2), remaining decimal(19,2), status string"


@pytest.fixture(scope="module")
def invoices(spark):
    return spark.createDataFrame([
        (1, 1, 7, "A", D(2024, 12, 15), D(2025, 1, 15), 60, None, 60, "posted"),
        (2, 1, 8, "B", D(2024, 9, 1), D(2024, 9, 10), 50, 10, 40, "overdue"),
        (3, 1, 7, "C", D(2024, 12, 20), D(2024, 12, 25), 90, 0, 90, "draft"),
        (4, 1, 7, "D", D(2024, 12, 20), D(2024, 12, 25), 70, 70, 0, "paid"),
        (5, 2, 9, "E", D(2024, 12, 20), D(2024, 12, 2), 10, 0, 10, "partial"),
    ], INVOICE.replace("decimal(18,2)", "int").replace("decimal(19,2)", "int")).selectExpr(
        "id", "org_id", "customer_id", "invoice_no", "issue_date", "due_date", "CAST(total_amount AS decimal(18,2)) total_amount",
        "CAST(paid_amount AS decimal(18,2)) paid_amount", "CAST(remaining AS decimal(19,2)) remaining", "status")


def test_aging_report_names_parties_and_buckets(spark, invoices):
    parties = spark.createDataFrame([(7, " Seven ")], "id long, name string")
    got = ledger.aging_report(invoices, parties, ledger.AR_OPEN_STATUSES, AS_OF, 1, "invoice_no", "customer_id", "customer_name")
    assert rows(got.select("id", "customer_name", "paid_amount", "days_overdue", "bucket")) == [
        (1, "Seven", 0, -14, "not_due"), (2, None, 10, 113, ">90")]


def test_aging_buckets_of_one_tenant_are_all_there(invoices):
    got = ledger.aging_buckets(invoices, ledger.AR_OPEN_STATUSES, AS_OF, "n", 1).select("bucket", "n", "amount", "pct_of_total")
    assert {r["bucket"]: tuple(r)[1:] for r in got.collect()} == {
        "not_due": (1, 60, 60.0), "0-30": (0, 0, 0.0), "31-60": (0, 0, 0.0), "61-90": (0, 0, 0.0), ">90": (1, 40, 40.0)}


def test_dashboard_of_one_tenant(spark, invoices):
    bills = invoices.where("id = 1").withColumns({"remaining": F.lit(30).cast("decimal(19,2)"), "total_amount": F.lit(30).cast("decimal(18,2)")})
    pays = spark.createDataFrame([(1, D(2024, 12, 30), 500), (1, D(2025, 1, 2), 9)], "org_id long, transaction_date date, amount int")
    got = ledger.dashboard_summary(invoices.where("org_id = 1 AND id < 3"), bills, pays, AS_OF).first().asDict()
    assert got == {"org_id": 1, "open_ar": 100.0, "open_ap": 30.0, "dso": 50.0, "dpo": 30.0, "ccc": 20.0, "working_capital": 570.0,
                   "not_due_ar": 60.0, "overdue_ar": 40.0, "over_90_ar": 40.0}


def test_page_of_a_listing_counts_all_matches(invoices):
    page = ledger.paged_listing(invoices, 1, date_from="2024-12-01", offset=1, limit=1)
    assert [(r["id"], r["total_count"]) for r in page.collect()] == [(3, 3)]
    assert [r["id"] for r in ledger.paged_listing(invoices, 1, status=" Paid ").collect()] == [4]


def test_search_ignores_case_and_blank_terms(spark):
    parties = spark.createDataFrame([(1, 1, "customer", "K1", "Cong ty A", None, None), (2, 1, "supplier", None, "B", "x@CONG.vn", None),
                                     (3, 1, "customer", "K3", "C", None, "123"), (4, 2, "customer", "K4", "cong", None, None)],
                                    "id long, org_id long, kind string, code string, name string, email string, phone string")
    found = lambda term: {r["id"] for r in ledger.text_search(parties, 1, term).collect()}
    assert (found("cOng"), found(" "), found("%")) == ({1, 2}, {1, 2, 3}, set())


def test_active_tenants_fall_back_when_there_are_none(spark):
    schema, day = "org_id long, updated_at timestamp", dt.datetime(2024, 1, 1)
    some, none = spark.createDataFrame([(3, day), (None, day)], schema), spark.createDataFrame([], schema)
    assert rows(ledger.active_tenants(some, none)) == [(3, day)]
    assert rows(ledger.active_tenants(none, none, fallback=5)) == [(5, None)]


def test_report_ends_with_the_total(spark):
    lines = spark.createDataFrame([(D(2024, 1, 1), "web", 10.0, 4.0), (D(2024, 1, 1), "web", 20.0, 5.0), (D(2024, 2, 1), None, 5.0, 1.0)],
                                  "month_date date, channel string, revenue double, gross_profit double")
    assert set(rows(ledger.report_with_total(lines))) == {
        (D(2024, 1, 1), "web", 2, 30.0, 9.0), (D(2024, 2, 1), None, 1, 5.0, 1.0), (None, "TOTAL", 3, 35.0, 10.0)}


# ---------------------------------------------------------------- data-quality checks

def test_row_counts_against_expectations(spark):
    actual = spark.createDataFrame([("a", 103), ("b", 108), ("c", 120), ("d", 5)], "model_name string, actual_rows long")
    expected = spark.createDataFrame([("a", 100), ("b", 100), ("c", 100)], "model_name string, expected_rows long")
    assert rows(quality.row_variance(actual, expected)) == [
        ("a", 100, 103, 3.0, "PASS"), ("b", 100, 108, 8.0, "WARN"), ("c", 100, 120, 20.0, "FAIL"), ("d", None, 5, None, "NO_EXPECTATION")]


def test_formula_rules_count_failing_rows(spark):
    lines = spark.createDataFrame([(10.0, 30.0, 20.0), (11.0, 30.0, 20.0), (None, 1.0, 1.0)], "gross_profit double, revenue double, cost double")
    docs = spark.createDataFrame([(5, 10, D(2024, 2, 1), D(2024, 1, 1)), (11, 10, None, D(2024, 1, 1)), (None, 10, D(2024, 1, 1), D(2024, 2, 1))],
                                 "paid_amount int, total_amount int, due_date date, issue_date date")
    assert rows(quality.expression_rules(lines, docs)) == [
        ("due >= issue", 3, 1, "FAIL"), ("gross_profit = revenue - cost", 2, 1, "FAIL"), ("paid <= total", 3, 1, "FAIL")]


def test_duplicates_and_missing_tenants(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, None), (2, 1)], "id long, org_id long")
    assert rows(quality.duplicate_check("x", df, ["id"], "org_id")) == [("x", 1, 2, 1, "FAIL")]
    assert rows(quality.duplicate_check("x", df.where("id = 2"), ["id"], None)) == [("x", 0, 0, None, "PASS")]


def test_references_to_missing_rows(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id long")
    allocations = spark.createDataFrame([(1, 10, 100), (2, 99, 100), (3, 10, 999), (4, 10, None)], "id long, payment_id long, ar_invoice_id long")
    docs = spark.createDataFrame([(100, 7, "posted"), (101, 8, "odd"), (102, None, None)], "id long, customer_id long, status string")
    assert rows(quality.relationship_checks(allocations, docs, ids(10), ids(100), ids(7))) == [
        ("alloc_invoice", 3, "999"), ("alloc_payment", 2, "99"), ("invoice_customer", 101, "8"),
        ("invoice_status", 101, "odd"), ("invoice_status", 102, None)]


def test_drift_between_two_years(spark):
    pay = spark.createDataFrame([(D(2023, 5, 1), m, True, 1.0) for m in ("card", "card", "cash", "cash")]
                                + [(D(2024, 5, 1), "card", True, 10.0), (D(2024, 5, 1), "card", True, 20.0), (D(2024, 5, 1), "cash", True, 30.0),
                                   (D(2024, 5, 1), "wire", False, 99.0)], "order_date date, method string, is_successful boolean, amount_vnd double")
    got = quality.kl_drift(pay).first()
    assert math.isclose(got["kl"], 0.25 * math.log(0.5)) and tuple(got)[1:] == (1, 20.0, True)


def test_jump_of_a_success_rate(spark):
    given = [(1, D(2024, 1, 5), True), (1, D(2024, 2, 5), True), (1, D(2024, 2, 6), False), (1, D(2024, 3, 5), True), (1, D(2024, 3, 6), False)]
    pay = spark.createDataFrame(given, "customer_no long, order_date date, is_successful boolean")
    assert rows(quality.feature_jump(pay)) == [(1, D(2024, 2, 1), 0.5, 1.0, -0.5)]


# ---------------------------------------------------------------- reconciliation

@pytest.fixture(scope="module")
def links(spark):
    return spark.createDataFrame([("b1", D(2024, 12, 1), 10.0, 1, "HIGH"), ("b2", D(2024, 12, 2), 20.0, 2, "LOW"), ("b3", D(2024, 12, 3), 30.0, 3, "LOW"),
                                  ("b4", D(2024, 12, 22), 40.0, None, "UNMATCHED")],
                                 "bank_txn_id string, bank_date date, bank_amount_vnd double, payment_id long, match_confidence string")


def test_unmatched_lines_and_match_rate(spark, links):
    bank = spark.createDataFrame([("b4", " Shop "), ("b1", "x")], "txn_id string, counterparty_name string")
    assert rows(reconcile.unmatched_bank(links, bank, AS_OF)) == [("b4", D(2024, 12, 22), 40.0, "Shop", 10)]
    assert rows(reconcile.match_rate(links)) == [(4, 3, 0.75, "PASS")]
    assert rows(reconcile.match_rate(links.where("payment_id IS NULL"))) == [(1, 0, 0.0, "WARN")]


REVIEW = "review_id long, booking_id string, order_id string, action string, reviewed_at timestamp"


def test_newest_decision_counts_in_the_review_queue(spark, links):
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    orders = spark.createDataFrame([(k,) for k in range(1, 6)], "payment_id long")
    decisions = [(1, "b1", "1.0", "reject", at(1)), (2, "b1", "1.0", " Confirm", at(2)), (2, "b1", "1.0", " Confirm", at(2)), (3, "b2", "2.0", "reject", at(1))]
    queue = reconcile.match_review_queue(links, spark.createDataFrame(decisions, REVIEW), orders)
    assert rows(queue.select("bank_txn_id", "pending_reason")) == [
        ("b2", "suggestion_rejected"), ("b3", "awaiting_decision"), ("b4", "no_suggestion")]


def test_clashing_reviews(spark, links):
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    orders = spark.createDataFrame([(k,) for k in range(1, 6)], "payment_id long")
    decisions = [(1, "b1", "1.0", "confirm", at(1)), (2, "b4", "1.0", "confirm", at(1)),  # the greater id holds: b4 pays order 1
                 (3, "b2", "2.0", "confirm", at(1)), (4, "b2", "5.0", "confirm", at(3)), (5, "b2", None, "reject", at(4)),  # nothing left for b2
                 (6, "b3", "99.0", "confirm", at(5)), (7, "nowhere", "3.0", "reject", at(5))]  # no such order or booking
    queue = reconcile.match_review_queue(links, spark.createDataFrame(decisions, REVIEW), orders)
    assert rows(queue.select("bank_txn_id", "pending_reason")) == [("b1", "order_settled"), ("b2", "suggestion_rejected"), ("b3", "awaiting_decision")]


def test_bulk_import_gives_each_invoice_a_result(spark):
    june, july = D(2024, 6, 1), D(2024, 7, 1)
    batch = spark.createDataFrame([(1, 1, "A1", june, 7, 100), (2, 1, " a1", july, 7, 100), (3, 1, "B", july, 7, 100), (4, 1, "b ", july, 7, 100),
                                   (5, None, "X", july, 7, 100), (6, 1, "C", july, 8, 100), (7, 1, "D", july, 7, 0), (8, 1, "E", july, 7, 100)],
                                  "id long, org_id long, invoice_no string, issue_date date, customer_id long, total_amount int")
    parties = spark.createDataFrame([(7, 1, "customer"), (8, 1, "supplier")], "id long, org_id long, kind string")
    assert {r["id"]: r["result"] for r in reconcile.bulk_import_validate(batch, parties, july).collect()} == {
        2: "duplicate_existing", 3: "duplicate_in_batch", 4: "duplicate_in_batch", 5: "missing_org", 6: "missing_customer", 7: "bad_amount", 8: "ok"}


# ---------------------------------------------------------------- features and anomalies

def test_scores_within_method_and_country(spark):
    pay = spark.createDataFrame([(1, "card", "VN", 1.0), (2, "card", " VN", 2.0), (3, "card", "VN", 3.0), (4, "cash", "VN", 10.0), (5, "cash", "VN", None)],
                                "payment_id long, method string, shipping_country string, amount_vnd double")
    got = rows(features.zscore_grouped(pay, threshold=1.2).select("payment_id", "z_method", "is_suspected"))
    assert got == [(1, -1.0, False), (2, 0.0, False), (3, 1.0, False), (4, None, True)]


def test_outlier_among_newest_versions(spark):
    seen = dt.datetime(2024, 12, 31)
    given = [(k, seen, 10, 1, D(2024, 12, k), 5) for k in range(1, 10)]
    given += [(10, seen, 100, 1, D(2024, 12, 10), 5), (10, dt.datetime(2024, 12, 1), 9999, 1, D(2024, 12, 10), 5), (11, seen, 500, 2, D(2024, 12, 1), 5)]
    pay = spark.createDataFrame(given, "id long, updated_at timestamp, amount int, org_id long, transaction_date date, account_id long")
    got = features.zscore_outliers(pay, 1, AS_OF).collect()
    assert [(r["id"], round(r["z_score"], 3), r["severity"]) for r in got] == [(10, 2.846, "HIGH")]


def test_daily_flows_by_type(spark):
    docs = spark.createDataFrame([(1, "posted", D(2024, 1, 5), 7), (1, "draft", D(2024, 1, 6), 8)], "org_id long, status string, issue_date date, total_amount int")
    pay = spark.createDataFrame([(1, D(2024, 1, 5), 10), (1, D(2024, 1, 5), 20), (1, D(2024, 1, 9), 60), (1, AS_OF, 1)], "org_id long, transaction_date date, amount int")
    assert rows(features.daily_cashflow_by_type(docs, docs.limit(0), pay, AS_OF)) == [
        (1, "collection", D(2024, 1, 5), 30.0, None, 30.0), (1, "collection", D(2024, 1, 9), 60.0, 30.0, 45.0), (1, "invoiced", D(2024, 1, 5), 7.0, None, 7.0)]


def test_tokens_of_a_bank_line(spark):
    bank = spark.createDataFrame([("t", "KH  Don-hang 123", "TT 45, ABC"), ("u", None, None)], "booking_id string, ctpty_nm string, rmt_inf_ustrd1 string")
    got = {r["txn_id"]: tuple(r)[1:] for r in features.txn_text_features(bank).collect()}
    assert got["t"] == ("kh don hang 123", ["kh", "don", "hang", "123"], 4, 3, 7, 2, 9, "123", True)
    assert got["u"] == ("", [], 0, 0, 0, 0, 0, None, False)


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([("a", 0.9, True), ("b", 0.7, True), ("c", 0.5, False), ("d", 0.3, False), ("e", 0.8, False)],
                                 "txn_id string, anomaly_score double, is_anomaly boolean").withColumn("threshold", F.lit(0.58))


def test_indicators_by_year(spark):
    gdp = dims.MACRO_INDICATORS["gdp_growth"]
    given = spark.createDataFrame([("VN", gdp, 2020, 1.0), ("VN", gdp, 2021, 3.0), ("VN", gdp, 2023, 4.0), ("US", gdp, 2022, 9.0)],
                                  "country_code string, indicator_code string, year int, value double")
    got = dims.macro_indicators(given).select("year", "gdp_growth", "gdp_growth_change", "inflation", "completeness")
    assert rows(got) == [(2020, 1.0, None, None, 1), (2021, 3.0, 2.0, None, 1), (2023, 4.0, None, None, 1)]


# ---------------------------------------------------------------- incremental runs end where one full run does

def same(incremental_df, full_df):
    columns = incremental_df.columns
    return rows(incremental_df) == rows(full_df.select(*columns))


def test_look_back_equals_staging_everything(spark, sf001):
    assert same(incremental.build_incremental_payments_lookback(spark, sf001), staging.build_stg_payments(spark, sf001))


def test_refreshed_customers_equal_all_recomputed(spark, sf001):
    got, full = incremental.build_refresh_changed_customers(spark, sf001), features.build_ftr_payment_pattern(spark, sf001)
    key = lambda df: sorted((r["customer_no"], r["payment_count"], round(r["total_amount_vnd"], 2)) for r in df.collect())
    assert key(got) == key(full)


def test_appended_lines_equal_all_dated_lines(spark, sf001):
    full = facts.build_fact_bank_txn(spark, sf001).where("txn_date IS NOT NULL")
    assert rows(incremental.build_append_after_max(spark, sf001).select("txn_id")) == rows(full.select("txn_id"))


def test_new_customers_are_added_once(spark, sf001):
    got = incremental.build_append_new_customers(spark, sf001).select("customer_no")
    assert rows(got) == rows(dims.build_dim_customer(spark, sf001).select("customer_no"))


def test_merged_features_have_each_customer_once(spark, sf001):
    got = incremental.build_merge_customer_features(spark, sf001)
    assert got.count() == got.select("customer_no").distinct().count() > 0
    assert {r["as_of"] for r in got.select("as_of").distinct().collect()} <= {D(2024, 7, 1), AS_OF}


def test_forecast_window_is_replaced_whole(spark, sf001):
    got = incremental.build_replace_forecast_window(spark, sf001)
    per_tenant = got.groupBy("org_id").agg(F.count("*").alias("n"), F.count_distinct("forecast_date").alias("days"),
                                           F.min("forecast_date").alias("a"), F.max("forecast_date").alias("b"))
    assert {tuple(r)[1:] for r in per_tenant.collect()} == {(123, 123, D(2024, 10, 1), D(2025, 1, 31))}
