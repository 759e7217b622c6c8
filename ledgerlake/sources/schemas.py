"""Declared schemas of the raw (bronze) tables.

Raw files are always read with these schemas, never inferred: a column
missing from an older file layout reads as NULL instead of failing the job.
"""

from pyspark.sql import types as T

S, L, D, TS, DT, B = (T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(),
                      T.DateType(), T.BooleanType())
MONEY = T.DecimalType(18, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SALES_SNAPSHOT = _schema(
    ("month", L), ("week", L), ("site", L), ("branch_id", L), ("channel_id", S),
    ("distribution_channel", S), ("distribution_channel_code", S), ("sold_quantity", L),
    ("cost_price", L), ("net_price", L), ("customer_id", S), ("product_id", S),
    ("snapshot_date", DT))

SHOP_ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("customer_name", S), ("customer_email", S),
    ("customer_phone", S), ("order_date", TS), ("order_status", S), ("order_amount", D),
    ("payment_method", S), ("payment_status", S), ("payment_date", TS),
    ("shipping_address", S), ("shipping_city", S), ("shipping_country", S),
    ("shipping_date", TS), ("delivery_date", TS), ("carrier", S), ("tracking_number", S),
    ("product_id", S), ("product_category", S), ("ratings", D), ("ingested_at", TS))

BANK_TXNS = _schema(
    ("booking_id", S), ("acct_id", S), ("acct_ccy", S), ("bookg_dt_tm_gmt", TS),
    ("bookg_amt", D), ("bookg_amt_nmrc", L), ("bookg_cdt_dbt_ind", S), ("ctpty_nm", S),
    ("ctpty_acct_id_iban", S), ("end_to_end_id", S), ("rmt_inf_ustrd1", S),
    ("year_month", L), ("ingested_at", TS))

AR_INVOICES_RAW = _schema(
    ("business_code", S), ("cust_number", S), ("name_customer", S), ("clear_date", S),
    ("business_year", D), ("doc_id", D), ("posting_date", S), ("document_create_date", L),
    ("due_in_date", D), ("invoice_currency", S), ("total_open_amount", D),
    ("baseline_create_date", D), ("cust_payment_terms", S), ("invoice_id", D),
    ("is_open", L))

APP_INVOICES = _schema(
    ("id", L), ("org_id", L), ("invoice_no", S), ("customer_id", L), ("issue_date", DT),
    ("due_date", DT), ("total_amount", MONEY), ("paid_amount", MONEY), ("status", S),
    ("notes", S), ("created_at", TS), ("updated_at", TS))

AP_BILLS = _schema(
    ("id", L), ("org_id", L), ("bill_no", S), ("supplier_id", L), ("issue_date", DT),
    ("due_date", DT), ("total_amount", MONEY), ("paid_amount", MONEY), ("status", S),
    ("notes", S), ("created_at", TS), ("updated_at", TS))

APP_PAYMENTS = _schema(
    ("id", L), ("org_id", L), ("account_id", L), ("transaction_date", DT),
    ("amount", MONEY), ("payment_method", S), ("reference_code", S), ("notes", S),
    ("created_at", TS), ("updated_at", TS))

PAYMENT_ALLOCATIONS = _schema(
    ("id", L), ("org_id", L), ("payment_id", L), ("ar_invoice_id", L), ("ap_bill_id", L),
    ("allocated_amount", MONEY), ("created_at", TS), ("updated_at", TS))

PARTIES = _schema(
    ("id", L), ("org_id", L), ("kind", S), ("code", S), ("name", S), ("email", S),
    ("phone", S), ("tax_code", S), ("created_at", TS))

FX_RATES = _schema(("currency", S), ("rate_to_vnd", D), ("effective_date", DT))

CODE_MAPS = _schema(("map_name", S), ("source_code", S), ("target_code", S), ("attribute", S))

API_PAYLOADS = _schema(("payload_id", L), ("source", S), ("fetched_at", TS), ("payload", S))

MATCH_REVIEWS = _schema(("review_id", L), ("booking_id", S), ("order_id", S), ("action", S), ("notes", S), ("reviewed_at", TS))

STATEMENT_FILES = _schema(("file_id", L), ("file_name", S), ("received_at", TS), ("content", S))

SCHEMAS = {
    "match_reviews": MATCH_REVIEWS,
    "statement_files": STATEMENT_FILES,
    "sales_snapshot": SALES_SNAPSHOT,
    "shop_orders": SHOP_ORDERS,
    "bank_txns": BANK_TXNS,
    "ar_invoices_raw": AR_INVOICES_RAW,
    "app_invoices": APP_INVOICES,
    "ap_bills": AP_BILLS,
    "app_payments": APP_PAYMENTS,
    "payment_allocations": PAYMENT_ALLOCATIONS,
    "parties": PARTIES,
    "fx_rates": FX_RATES,
    "code_maps": CODE_MAPS,
    "api_payloads": API_PAYLOADS,
}

# Seeds and reference payloads stay small whatever the data volume; the
# bound is still checked before a broadcast (see operators.lookups).
SEED_ROW_LIMIT = 100_000
