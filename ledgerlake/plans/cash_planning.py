"""Money owed and due: payment schedule of supplier bills, and monthly customer statements."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import as_date, lit_date
from ledgerlake.plans import staging as st
from ledgerlake.plans.facts import DEFAULT_AS_OF
from ledgerlake.plans.ledger import AP_OPEN_STATUSES, AR_OPEN_STATUSES, INACTIVE_STATUSES
from ledgerlake.sources.tables import Lake

MONEY = "decimal(28,2)"


def supplier_payment_schedule(bills_cur: DataFrame, inv_cur: DataFrame, as_of=DEFAULT_AS_OF,
                              opening_cash: Decimal | float | Mapping[int, Decimal] = 0) -> DataFrame:
    """Every open bill with the day it is to be paid and what is left of the tenant's cash afterwards.

    Documents are settled on their due date, overdue ones and those without a date on ``as_of``.  Receipts of a
    day come in before its bills go out.  ``opening_cash`` is one amount for every tenant or one for each.

    Balances are first carried over the totals of each tenant's due dates, which the calendar bounds, and then over
    the bills of one due date, so a large tenant is not one task.
    """
    a = lit_date(as_date(as_of))
    pay_date = F.when(F.col("due_date") >= a, F.col("due_date")).otherwise(a)

    def open_documents(rows: DataFrame, statuses) -> DataFrame:
        return rows.where(F.col("org_id").isNotNull() & F.col("status").isin(*statuses) & (F.col("remaining") > 0)).withColumn("pay_date", pay_date)

    bills = open_documents(bills_cur, AP_OPEN_STATUSES).select(F.col("id").alias("bill_id"), "org_id", "supplier_id", "pay_date", "due_date",
                                                               F.col("remaining").cast("decimal(19,2)").alias("amount"))
    receipts = open_documents(inv_cur, AR_OPEN_STATUSES).groupBy("org_id", "pay_date").agg(F.sum("remaining").cast(MONEY).alias("change"))
    out = bills.groupBy("org_id", "pay_date", "due_date").agg((-F.sum("amount")).cast(MONEY).alias("change"))
    steps = out.withColumn("is_bill", F.lit(True)).unionByName(
        receipts.withColumns({"due_date": F.lit(None).cast("date"), "is_bill": F.lit(False)}))
    before = (Window.partitionBy("org_id").orderBy("pay_date", "is_bill", F.col("due_date").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    if isinstance(opening_cash, Mapping):
        cash = F.coalesce(*[F.when(F.col("org_id") == org, F.lit(Decimal(str(x)))) for org, x in opening_cash.items()], F.lit(Decimal(0)))
    else:
        cash = F.lit(Decimal(str(opening_cash)))
    starts = (steps.withColumn("start", cash.cast(MONEY) + F.coalesce(F.sum("change").over(before), F.lit(0)))
              .where("is_bill").select("org_id", "pay_date", F.col("due_date").alias("of_due"), "start"))
    within = Window.partitionBy("org_id", "pay_date", "due_date").orderBy("bill_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = (F.col("start") - F.col("spent")).cast(MONEY)
    return (bills.withColumn("spent", F.sum("amount").over(within)).join(starts, ["org_id", "pay_date"])
            .where(F.col("due_date").eqNullSafe(F.col("of_due")))
            .select("bill_id", "org_id", "supplier_id", "pay_date", "amount", balance.alias("balance_after"), (balance >= 0).alias("is_covered")))


def customer_statements(inv_cur: DataFrame, allocs_cur: DataFrame, pays_cur: DataFrame, parties: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer and month, from the first entry to the month before ``as_of``: balances, invoices, payments.

    Payments count on the day of the payment, for the tenant and customer of the invoice they are allocated to.
    Months without entries carry the balance forward.
    """
    a = lit_date(as_date(as_of))
    invoices = inv_cur.where(F.col("org_id").isNotNull() & F.col("customer_id").isNotNull() & ~F.col("status").isin(*INACTIVE_STATUSES))
    zero = F.lit(0).cast(MONEY)
    issued = invoices.select("org_id", "customer_id", F.col("issue_date").alias("day"), F.col("total_amount").cast(MONEY).alias("invoiced"), zero.alias("paid"))
    settled = (allocs_cur.where("target = 'invoice'").select(F.col("ar_invoice_id").alias("id"), "payment_id", "allocated_amount")
               .join(invoices.select("id", "org_id", "customer_id"), "id")
               .join(pays_cur.select(F.col("id").alias("payment_id"), F.col("transaction_date").alias("day")), "payment_id")
               .select("org_id", "customer_id", "day", zero.alias("invoiced"), F.col("allocated_amount").cast(MONEY).alias("paid")))
    months = (issued.unionByName(settled).where(F.col("day") < a)
              .groupBy("org_id", "customer_id", F.trunc("day", "month").alias("entry_month"))
              .agg(F.sum("invoiced").cast(MONEY).alias("i"), F.sum("paid").cast(MONEY).alias("p")))
    order = Window.partitionBy("org_id", "customer_id").orderBy("entry_month")
    closing = F.sum(F.col("i") - F.col("p")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY)
    last = F.trunc(F.date_sub(a, 1), "month")
    until = F.coalesce(F.add_months(F.lead("entry_month").over(order), -1), last)
    own = F.col("month") == F.col("entry_month")
    rows = (months.withColumns({"closing_balance": closing, "until": until})
            .withColumn("month", F.explode(F.expr("sequence(entry_month, until, INTERVAL 1 MONTH)")))
            .withColumn("opening_balance", F.when(own, F.col("closing_balance") - F.col("i") + F.col("p")).otherwise(F.col("closing_balance")).cast(MONEY)))
    names = parties.select(F.col("id").alias("customer_id"), F.trim("name").alias("customer_name"))
    return rows.join(names, "customer_id", "left").select(
        "org_id", "customer_id", "month", "customer_name", "opening_balance", F.when(own, F.col("i")).otherwise(zero).alias("invoiced"),
        F.when(own, F.col("p")).otherwise(zero).alias("paid"), "closing_balance")


def build_supplier_payment_schedule(spark, data_dir: str, as_of=DEFAULT_AS_OF, opening_cash=0) -> DataFrame:
    lake = Lake(spark, data_dir)
    return supplier_payment_schedule(st.ap_bills_current(lake.ap_bills), st.app_invoices_current(lake.app_invoices), as_of, opening_cash)


def build_customer_statements(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    lake = Lake(spark, data_dir)
    return customer_statements(st.app_invoices_current(lake.app_invoices), st.allocations_current(lake.payment_allocations),
                               st.app_payments_current(lake.app_payments), lake.parties, as_of)
