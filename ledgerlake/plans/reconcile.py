"""One-to-one reconciliation between bank lines, payments, orders and shipments.

Candidates come from bucketed band joins (``operators.matching.band_join``)
or, where these would be too many pairs, from a search for each row's best
partners (``nearest_in_amount``, ``first_in_band``); selection is the
mutual-best rule on two windows partitioned by each side's id, with the
other side's id as a final tiebreak so results are deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import as_date, int_before_dot, lit_date, pct
from ledgerlake.operators.matching import AbsBand, DayBand, RatioBand, band_join, first_in_band, mutual_best, nearest_in_amount, nearest_on_other_days, rank_within
from ledgerlake.plans import staging as st
from ledgerlake.plans.facts import DEFAULT_AS_OF, bank_fact, fact_payments, payments, sales_lines, shipments
from ledgerlake.session import cut_lineage, new_work_path, ship_package, stored
from ledgerlake.sources.tables import Lake

BANK_WINDOW_DAYS = 7
BANK_AMOUNT_TOL = 0.10
PAIRED_ROWS = 200  # customers with more shipments and names with more payments are searched without forming pairs
NAME_HEAD = 5
AUTO_MATCH_DAY = dt.date(2024, 5, 31)


# ---------------------------------------------------------------- bank <-> payment

def bank_inflows(fact_bank: DataFrame) -> DataFrame:
    return fact_bank.where(F.col("is_inflow") & (F.col("amount_vnd") > 0) & F.col("txn_date").isNotNull())


def names_inside(texts: DataFrame, names: DataFrame, text: str, name: str) -> DataFrame:
    """Pairs of a text and a name that occurs in it.

    Equality joins on the texts' substrings, so the work grows with the number of distinct texts
    and not with texts times names.  The names' first letters, of which there are few, are looked up
    first; only where they occur are longer substrings compared.
    """
    names = stored(names.select(name).where(F.col(name) != "").distinct(), "names")
    heads = stored(names.select(F.substring(name, 1, NAME_HEAD).alias("_head")).distinct(), "name_heads")
    longest = names.agg(F.max(F.length(name))).scalar()

    def parts(rows: DataFrame, least: int, most, part: str) -> DataFrame:
        """Substrings from ``_start`` of ``least`` to ``most`` characters."""
        size = F.least(most, F.length(text) - F.col("_start") + 1)
        sizes = F.when(size >= least, F.sequence(F.lit(least), size))
        return rows.select(text, "_start", F.explode(sizes).alias("_size")).select(
            text, "_start", F.substring(F.col(text), F.col("_start"), F.col("_size")).alias(part))
    starts = texts.select(text).where(F.col(text) != "").distinct().select(
        text, F.explode(F.sequence(F.lit(1), F.length(text))).alias("_start"))
    begun = stored(parts(starts, 1, F.lit(NAME_HEAD), "_head").join(heads, "_head"), "names_begun")
    short = begun.where(F.length("_head") < NAME_HEAD).select(text, F.col("_head").alias(name))
    long = parts(begun.where(F.length("_head") == NAME_HEAD), NAME_HEAD, longest, name).select(text, name)
    return short.unionByName(long).join(names, name).distinct()


def link_bank_payment(fact_bank: DataFrame, pay: DataFrame, days: int = BANK_WINDOW_DAYS,
                      tol: float = BANK_AMOUNT_TOL) -> DataFrame:
    """Score bank inflow x successful payment candidates and keep mutual best pairs (score >= 30);
    all other inflows are returned once as UNMATCHED.

    For a given day gap and name score the nearest amount scores best, so the candidates are each
    row's nearest partners among all rows, and among the rows whose names match.  Other days are
    searched only for rows whose best pair so far scores no more than these days can give.  Pairs carry
    dates and amounts from the search on, and each side's best pair is found before pairs are shuffled.
    """
    left = stored(bank_inflows(fact_bank).select(
        F.col("txn_id").alias("bank_txn_id"), F.col("txn_date").alias("bank_date"),
        F.col("amount_vnd").alias("bank_amount_vnd"),
        F.lower(F.trim("counterparty_name")).alias("_cp")), "bank_inflows")
    right = stored(pay.where(F.col("is_successful") & F.col("payment_date").isNotNull() & F.col("payment_id").isNotNull()).select(
        "payment_id", "payment_date", F.col("amount_vnd").alias("payment_amount_vnd"),
        F.lower(F.split_part(F.col("customer_email"), F.lit("@"), F.lit(1))).alias("_local")), "successful_payments")
    ids, band, dates = ["bank_txn_id", "payment_id"], RatioBand("bank_amount_vnd", "payment_amount_vnd", tol), ("bank_date", "payment_date")
    facts = [*dates, "bank_amount_vnd", "payment_amount_vnd"]
    inflows = left.where(F.col("bank_txn_id").isNotNull())
    sizes = left.count(), right.count()
    found = stored(names_inside(left, right, "_cp", "_local").withColumn("name_score", F.when(F.col("_cp") == F.col("_local"), 20).otherwise(10)), "names_found")
    # names of few payments are joined in pairs, the others searched in groups of a name and its score
    busy = stored(right.groupBy("_local").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > PAIRED_ROWS).select("_local"), "busy_names")
    near = (F.abs(F.datediff("payment_date", "bank_date")) <= days) & (F.abs(F.col("payment_amount_vnd") - F.col("bank_amount_vnd")) / F.col("bank_amount_vnd") <= tol)
    named = inflows.join(found.join(busy, "_local", "left_anti"), "_cp").join(right, "_local").where(near).select(*ids, *facts, "name_score")
    often = found.join(busy, "_local", "left_semi")
    often_named = nearest_in_amount(inflows.join(often, "_cp"), right.join(often.select("_local", "name_score").distinct(), "_local"), *ids, days, band, dates,
                                    on=["_local", "name_score"], keep=[*facts, "name_score"], sizes=sizes)

    def scored(pairs: DataFrame) -> DataFrame:
        diff = F.abs(F.col("bank_amount_vnd") - F.col("payment_amount_vnd"))
        ratio = diff / F.col("bank_amount_vnd")
        gap = F.abs(F.datediff("payment_date", "bank_date"))
        amount_score = F.when(diff <= 100_000, 40).when(ratio <= 0.01, 30).when(ratio <= 0.05, 10).otherwise(0)
        date_score = F.when(gap == 0, 40).when(gap == 1, 30).when(gap <= 3, 20).when(gap <= 7, 10).otherwise(0)
        cands = pairs.select(*ids, "payment_date", "payment_amount_vnd", "name_score", amount_score.alias("amount_score"), date_score.alias("date_score"),
                             diff.alias("_adiff"), gap.alias("_gap"))
        cands = cands.withColumn("total_score", F.col("amount_score") + F.col("date_score") + F.col("name_score"))
        return cands.where(F.col("total_score") >= 30)

    def unnamed(pairs: DataFrame) -> DataFrame:
        """A pair whose names match can also come from here; it then ranks behind itself."""
        return scored(pairs.withColumn("name_score", F.lit(0)))

    def open_days(rows: DataFrame, row_id: str) -> DataFrame:
        """Rows that another day can still improve, with the days to search: without a matching name
        the next day gives 70 at most, the second and third 60, later ones 50."""
        top = F.col("_top")
        reach = F.when(top > 70, 0).when(top > 60, 1).when(top > 50, 3).otherwise(days)
        tops = first.groupBy(row_id).agg(F.max("total_score").alias("_top"))
        return rows.join(tops, row_id, "left").withColumn("_reach", F.least(reach, F.lit(days))).where("_reach > 0").drop("_top")
    inflows, offers = inflows.drop("_cp"), right.drop("_local")
    first = stored(scored(named.unionByName(often_named)).unionByName(unnamed(nearest_in_amount(inflows, offers, *ids, 0, band, dates, keep=facts, sizes=sizes))), "scored_pairs")
    asked = [other + 2 * days * own for own, other in (sizes, sizes[::-1])]  # at most, if all days are open for all rows
    later = [nearest_on_other_days(open_days(inflows, "bank_txn_id"), offers, *ids, "_reach", band, dates, keep=facts, expected=asked[0]),
             nearest_on_other_days(inflows, open_days(offers, "payment_id"), *ids, "_reach", band, dates, side="right", keep=facts, expected=asked[1])]
    cands = first.unionByName(unnamed(later[0].unionByName(later[1])))
    scores = ["amount_score", "date_score", "name_score", "total_score"]

    def best(row_id: str, other_id: str, *more: str) -> DataFrame:
        rank = F.struct((-F.col("total_score")).alias("_rank"), "_adiff", "_gap", other_id, *more)
        return cands.groupBy(row_id).agg(F.min(rank).alias("_best")).select(row_id, *[f"_best.{c}" for c in (other_id, *more)])
    kept = best("bank_txn_id", "payment_id", "payment_date", "payment_amount_vnd", *scores).join(best("payment_id", "bank_txn_id"), ids)
    conf = F.when(F.col("total_score") >= 80, "HIGH").when(F.col("total_score") >= 50, "MEDIUM").otherwise("LOW")
    kept = kept.withColumn("match_confidence", conf)
    # every eligible inflow once: kept pairs carry their payment, the rest are left for review
    out = left.select("bank_txn_id", "bank_date", "bank_amount_vnd").join(kept, "bank_txn_id", "left")
    key = F.concat_ws("_", "bank_txn_id", F.coalesce(F.col("payment_id").cast("string"), F.lit("unmatched")))
    return out.select(key.alias("match_key"), "bank_txn_id", "bank_date", "bank_amount_vnd", "payment_id",
                      "payment_date", "payment_amount_vnd", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in scores],
                      F.coalesce(F.col("match_confidence"), F.lit("UNMATCHED")).alias("match_confidence"))


def unmatched_bank(links: DataFrame, fact_bank: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = lit_date(as_date(as_of))
    u = links.where(F.col("match_confidence") == "UNMATCHED").select("bank_txn_id", "bank_date", "bank_amount_vnd")
    names = fact_bank.select(F.col("txn_id").alias("bank_txn_id"), F.trim("counterparty_name").alias("counterparty_name"))
    return u.join(names, "bank_txn_id", "left").select(
        "bank_txn_id", "bank_date", "bank_amount_vnd", "counterparty_name",
        F.datediff(a, F.col("bank_date")).alias("days_waiting"))


def reconciliation_status(links: DataFrame) -> DataFrame:
    c = F.col("match_confidence")
    matched = c != "UNMATCHED"
    g = links.groupBy("bank_date").agg(
        F.count(F.lit(1)).alias("inflow_count"), F.count(F.when(matched, 1)).alias("matched_count"),
        F.count(F.when(c == "HIGH", 1)).alias("high_count"), F.count(F.when(c == "MEDIUM", 1)).alias("medium_count"),
        F.count(F.when(c == "LOW", 1)).alias("low_count"), F.count(F.when(~matched, 1)).alias("unmatched_count"),
        F.coalesce(F.sum(F.when(matched, F.col("bank_amount_vnd"))), F.lit(0.0)).alias("matched_amount_vnd"))
    return g.withColumn("match_rate_pct", pct("matched_count", "inflow_count"))


def match_rate(links: DataFrame, warn_below: float = 0.01) -> DataFrame:
    g = links.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count(F.when(F.col("match_confidence") != "UNMATCHED", 1)).alias("matched_rows"))
    rate = F.try_divide(F.col("matched_rows").cast("double"), F.col("total_rows").cast("double"))
    g = g.withColumn("match_rate", rate)
    return g.withColumn("status", F.when(F.col("match_rate") < warn_below, "WARN").otherwise("PASS"))


def auto_match(fact_bank: DataFrame, fact_pay: DataFrame, day=AUTO_MATCH_DAY, tolerance: float = 1000.0) -> DataFrame:
    """Payments of nearly equal amount on the bank line's date; the day itself, else the last 30 days.

    The fallback decision is part of the plan (a one-row flag joined in), not a
    driver-side branch.
    """
    d = lit_date(as_date(day))
    inflows = bank_inflows(fact_bank)
    flag = inflows.where(F.col("txn_date") == d).agg((F.count(F.lit(1)) > 0).alias("_has_day"))
    in_window = (F.col("txn_date") >= F.date_sub(d, 29)) & (F.col("txn_date") <= d)
    bank = inflows.where(in_window).crossJoin(flag).where(
        ~F.col("_has_day") | (F.col("txn_date") == d)).select(
        F.col("txn_id").alias("bank_txn_id"), F.col("txn_date").alias("bank_date"),
        F.col("amount_vnd").alias("bank_amount_vnd"), "_has_day")
    pay = fact_pay.where(F.col("is_successful") & (F.col("payment_date") >= F.date_sub(d, 29))
                         & (F.col("payment_date") <= d)).select(
        "payment_id", F.col("payment_date").alias("_pdate"), F.col("amount_vnd").alias("payment_amount_vnd"))
    cands = band_join(bank, pay.withColumnRenamed("_pdate", "bank_date"), on=["bank_date"],
                      bands=[AbsBand("bank_amount_vnd", "payment_amount_vnd", tolerance)])
    cands = cands.withColumn("difference_vnd", F.abs(F.col("bank_amount_vnd") - F.col("payment_amount_vnd")))
    per_bank = rank_within(cands, "bank_txn_id", ["difference_vnd", "payment_id"], "_rb").where("_rb = 1")
    per_pay = rank_within(per_bank, "payment_id", ["bank_txn_id"], "_rp").where("_rp = 1")
    return per_pay.select("bank_txn_id", "payment_id", "bank_amount_vnd", "payment_amount_vnd", "difference_vnd",
                          F.when(F.col("_has_day"), "day").otherwise("last_30_days").alias("window"))


def settled_by_review(reviews: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What people decided on bookings and orders: pairs that are confirmed, and pairs that are rejected.

    The newest decision on a pair counts, of equally new ones that with the greater id.  A booking pays one
    order and an order is paid by one booking: of clashing confirmations the newest holds, first for each booking
    and then for each order.  Confirmations of unknown orders are void.  A rejection without an order
    (``payment_id`` NULL) is one of every suggestion for that booking.
    """
    rows = reviews.select(F.col("booking_id").alias("bank_txn_id"), int_before_dot("order_id").alias("payment_id"), F.lower(F.trim("action")).alias("action"),
                          F.struct("reviewed_at", "review_id").alias("at"))
    newest = rows.groupBy("bank_txn_id", "payment_id").agg(F.max(F.struct("at", "action")).alias("last")).select("bank_txn_id", "payment_id", "last.*")
    confirmed = newest.where("action = 'confirm'").join(orders.select("payment_id").distinct(), "payment_id", "left_semi")
    confirmed = confirmed.groupBy("bank_txn_id").agg(F.max(F.struct("at", "payment_id")).alias("last")).select("bank_txn_id", "last.*")
    confirmed = confirmed.groupBy("payment_id").agg(F.max(F.struct("at", "bank_txn_id")).alias("last")).select("payment_id", "last.*")
    general = rows.where("action = 'reject' AND payment_id IS NULL").groupBy("bank_txn_id").agg(F.max("at").alias("rejected_at"))
    confirmed = confirmed.join(general, "bank_txn_id", "left").where("rejected_at IS NULL OR rejected_at < at")
    return confirmed.select("bank_txn_id", "payment_id"), newest.where("action = 'reject'").select("bank_txn_id", "payment_id")


def match_review_queue(links: DataFrame, reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Bank inflows that wait for a person, with the suggested payment and why they wait.

    Confirmed bookings are done.  The others wait because there is no suggestion, because it was rejected,
    because another booking was confirmed for its order, or because nobody has decided yet.
    """
    confirmed, rejected = settled_by_review(reviews, orders)
    waiting = links.join(confirmed, "bank_txn_id", "left_anti")
    pairs = rejected.where("payment_id IS NOT NULL").select("bank_txn_id", "payment_id", F.lit(True).alias("_pair"))
    every = rejected.where("payment_id IS NULL").select("bank_txn_id", F.lit(True).alias("_all"))
    taken = confirmed.select("payment_id", F.lit(True).alias("_taken"))
    reason = (F.when(F.col("payment_id").isNull(), "no_suggestion").when(F.coalesce("_pair", "_all", F.lit(False)), "suggestion_rejected")
              .when(F.col("_taken"), "order_settled").otherwise("awaiting_decision"))
    return (waiting.join(pairs, ["bank_txn_id", "payment_id"], "left").join(every, "bank_txn_id", "left").join(taken, "payment_id", "left")
            .select("bank_txn_id", "bank_date", "bank_amount_vnd", "payment_id", "match_confidence", reason.alias("pending_reason")))


# ---------------------------------------------------------------- order to cash

def order_to_cash(orders: DataFrame, maps: DataFrame, fx: DataFrame, fact_bank: DataFrame) -> DataFrame:
    """Every shop order with the days it was shipped, delivered, paid and received by the bank, and what is missing."""
    # one row per order first, so that its payment and its shipment never come from different deliveries
    source = [*st.PAYMENT_SOURCE, *(c for c in st.SHIPMENT_SOURCE if c not in st.PAYMENT_SOURCE)]
    one = cut_lineage(st.latest_orders(orders, source).drop("order_no"))
    pay = cut_lineage(st.stg_payments(one, maps, fx))
    ship = st.stg_shipments(one, maps).select(F.col("shipment_id").alias("payment_id"), "ship_date", "delivery_date", "delivery_status", F.lit(True).alias("_shipped"))
    bank = link_bank_payment(fact_bank, pay).where("payment_id IS NOT NULL").select("payment_id", "bank_txn_id", "bank_date")
    paid = F.coalesce("is_successful", F.lit(False))
    gap = (F.when((F.col("delivery_status") == "delivered") & ~F.coalesce(F.col("status").isin("paid", "refunded"), F.lit(False)), "DELIVERED_UNPAID")
           .when(paid & F.col("_shipped").isNull(), "PAID_UNSHIPPED").when(paid & F.col("bank_txn_id").isNull(), "PAID_UNBANKED"))
    return pay.join(ship, "payment_id", "left").join(bank, "payment_id", "left").select(
        F.col("payment_id").alias("order_no"), "order_date", "amount_vnd", F.col("status").alias("payment_status"), "ship_date", "delivery_date",
        F.when(paid, F.col("payment_date")).alias("paid_date"), "bank_txn_id", "bank_date", F.datediff("bank_date", "order_date").alias("days_to_cash"), gap.alias("gap"))


# ---------------------------------------------------------------- order <-> payment

def order_keys(lines: DataFrame) -> DataFrame:
    """Customer, product and month of the sales lines with the revenue of each; walk-in customers left out."""
    o = lines.select(st.customer_number("customer_code").alias("customer_no"), "product_code",
                     F.col("month_date").alias("order_month"), "revenue")
    o = o.where(F.col("customer_no").isNotNull() & (F.col("customer_no") != 0)).groupBy("customer_no", "product_code", "order_month").agg(
        F.sum("revenue").alias("order_amount"))
    key = F.md5(F.concat_ws("-", F.col("customer_no").cast("string"), "product_code",
                            F.col("order_month").cast("string")))
    return o.withColumn("order_key", key)


def link_order_payment(lines: DataFrame, pay: DataFrame, days: int = 30) -> DataFrame:
    """One payment per order of the same customer and product: nearest in time by steps, then nearest in amount."""
    orders = order_keys(lines).where(F.col("product_code").isNotNull())
    p = pay.where(F.col("is_successful") & F.col("payment_date").isNotNull()).select(
        "customer_no", F.trim("product_id").alias("product_code"), "payment_id", "payment_date", "amount_vnd")
    p = p.where(F.col("product_code").isNotNull() & F.col("customer_no").isNotNull())
    cands = band_join(orders, p, on=["customer_no", "product_code"],
                      bands=[DayBand("order_month", "payment_date", -days, days)])
    gap = F.abs(F.datediff("payment_date", "order_month"))
    cands = cands.withColumn("days_apart", gap).withColumn("_difference", F.abs(F.col("order_amount") - F.col("amount_vnd"))).withColumn(
        "score", (80 + F.when(gap <= 3, 20).when(gap <= 7, 15).otherwise(10)).cast("int"))
    best = mutual_best(cands, "order_key", "payment_id",
                       [F.col("score").desc(), F.col("_difference").asc_nulls_last(), "payment_id"],
                       [F.col("score").desc(), F.col("_difference").asc_nulls_last(), "order_key"])
    best = best.where(F.col("score") >= 50)
    return best.select("order_key", "customer_no", "product_code", "order_month", "payment_id", "payment_date",
                       "days_apart", "score")


# ---------------------------------------------------------------- order <-> shipment

def link_order_shipment(pay: DataFrame, ship: DataFrame, days: int = 7, tol: float = 0.20) -> DataFrame:
    """Best shipment of every order, and a second one of the same customer.

    Only an order's first two and a shipment's first partner can be kept, so these are searched for
    and pairs are formed only within customers of few shipments.
    """
    orders = stored(pay.where((F.col("amount_vnd") > 0) & F.col("order_date").isNotNull()).select(
        F.col("payment_id").alias("order_id"), F.col("customer_no").alias("o_customer"), "order_date",
        F.col("amount_vnd").alias("order_amount")), "order_amounts")
    amounts = pay.select(F.col("payment_id").alias("shipment_id"), F.col("amount_vnd").alias("ship_amount"))
    s = stored(ship.where(F.col("delivery_status") != "cancelled").join(amounts, "shipment_id", "inner").select(
        "shipment_id", F.col("customer_no").alias("s_customer"), "ship_date", "delivery_status", "ship_amount"), "shipment_amounts")
    window, near = DayBand("order_date", "ship_date", 0, days), RatioBand("order_amount", "ship_amount", tol)
    ids = ["order_id", "shipment_id"]

    # pairs of one customer outrank all others
    o, p = orders.withColumn("_c", F.col("o_customer")), s.withColumn("_c", F.col("s_customer"))
    busy = stored(p.groupBy("_c").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > PAIRED_ROWS).select("_c"), "busy_customers")
    same = band_join(o.join(busy, "_c", "left_anti"), p.join(busy, "_c", "left_anti"), on=["_c"], bands=[window, near]).select(ids)
    o, p = o.join(busy, "_c", "left_semi"), p.join(busy, "_c", "left_semi")
    own = band_join(o.withColumn("_id", F.col("order_id")), p.withColumn("_id", F.col("shipment_id")), on=["_c", "_id"], bands=[window, near])
    same = stored(same.unionByName(own.select(ids)).unionByName(first_in_band(o, p, *ids, window, near, n=2, on=["_c"]))
                  .unionByName(first_in_band(o, p, *ids, window, near, side="right", on=["_c"])).distinct(), "customer_pairs")

    # of the others, a pair counts only where neither side has one of these and each is the other's best
    # among all rows: nearly equal amounts on the same day, then the earliest
    def first_of_all(left: DataFrame, right: DataFrame, side: str) -> DataFrame:
        equal = first_in_band(left, right, *ids, DayBand("order_date", "ship_date", 0, 0), RatioBand("order_amount", "ship_amount", min(tol, 0.05)), side)
        return equal.unionByName(first_in_band(left, right, *ids, window, near, side))

    def having(rows: DataFrame, pairs: DataFrame, name: str, how: str) -> DataFrame:
        return rows.join(pairs.select(F.col(name).alias("_id")), F.col(name).eqNullSafe(F.col("_id")), how)
    found = stored(first_of_all(having(orders, same, "order_id", "left_anti"), s, "left"), "first_shipments")
    back = first_of_all(orders, having(having(s, found, "shipment_id", "left_semi"), same, "shipment_id", "left_anti"), "right")
    pairs = same.unionByName(found).unionByName(back).distinct().withColumnRenamed("order_id", "_id")
    cands = pairs.join(orders, F.col("_id").eqNullSafe(F.col("order_id"))).drop("_id").join(s, "shipment_id")
    same_cust = F.coalesce(F.col("o_customer") == F.col("s_customer"), F.lit(False))
    same_day = F.col("ship_date") == F.col("order_date")
    within5 = F.abs(F.col("ship_amount") - F.col("order_amount")) / F.col("order_amount") <= 0.05
    rule = (F.when((F.col("order_id") == F.col("shipment_id")) & same_cust, "EXACT")
            .when(same_cust & same_day, "CUSTOMER_SAME_DAY").when(same_cust, "CUSTOMER_WINDOW")
            .when(within5 & same_day, "AMOUNT_DATE").otherwise("WINDOW_ONLY"))
    conf = (F.when(rule == "EXACT", 0.95).when(rule == "CUSTOMER_SAME_DAY", 0.85)
            .when(rule == "CUSTOMER_WINDOW", 0.75).when(rule == "AMOUNT_DATE", 0.55).otherwise(0.35))
    cands = cands.select("*", rule.alias("match_rule"), conf.alias("confidence"),
                         F.datediff("ship_date", "order_date").alias("days_to_ship"))
    keep = (((F.col("_rank_l") == 1) & (F.col("_rank_r") == 1))
            | ((F.col("_rank_l") == 2) & (F.col("confidence") >= 0.75)))
    best = mutual_best(cands, "order_id", "shipment_id",
                       [F.col("confidence").desc(), "days_to_ship", "shipment_id"],
                       [F.col("confidence").desc(), "days_to_ship", "order_id"], keep=keep)
    return best.select("order_id", "shipment_id", "match_rule", "confidence", "days_to_ship",
                       F.when(F.col("delivery_status") == "delivered", "FULFILLED").otherwise("IN_PROGRESS")
                       .alias("fulfilment_status"))


# ---------------------------------------------------------------- allocations

def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component label of every node of a graph given as ``(left, right)`` string edges.

    Min-label propagation: each round every node takes the smallest label among
    itself and its neighbours; rounds repeat until no label changes, so the
    result is exact whatever the diameter.  Each round is checkpointed to the
    shared folder, which keeps the plan of later rounds short.
    """
    e = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).distinct()
    labels = cut_lineage(e.select(F.col("a").alias("node")).union(e.select(F.col("b").alias("node"))).distinct()
                         .withColumn("label", F.col("node")))
    while True:
        la = labels.select(F.col("node").alias("a"), F.col("label").alias("la"))
        lb = labels.select(F.col("node").alias("b"), F.col("label").alias("lb"))
        m = e.join(la, "a").join(lb, "b").select("a", "b", F.least("la", "lb").alias("m"))
        proposals = m.select(F.col("a").alias("node"), "m").union(m.select(F.col("b").alias("node"), "m"))
        new = labels.join(proposals.groupBy("node").agg(F.min("m").alias("m")), "node", "left").select(
            "node", F.least("label", F.coalesce("m", "label")).alias("label"))
        new = cut_lineage(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") < F.col("old"))
        if changed.limit(1).count() == 0:
            return new
        labels = new


def _fold_allocations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply allocations in the order of the rows: accept one when both the payment's and the
    document's accepted totals stay within their amounts."""
    pay_sum, doc_sum = {}, {}
    for pdf in batches:
        reasons = []
        for pid, kind, tid, amt, pay_cap, doc_cap in zip(pdf["payment_id"], pdf["target_kind"], pdf["target_id"],
                                                         pdf["amount"], pdf["pay_cap"], pdf["doc_cap"]):
            doc = (kind, tid)
            if pay_sum.get(pid, 0) + amt > pay_cap:
                reasons.append("exceeds_payment")
            elif doc_sum.get(doc, 0) + amt > doc_cap:
                reasons.append("exceeds_document")
            else:
                pay_sum[pid] = pay_sum.get(pid, 0) + amt
                doc_sum[doc] = doc_sum.get(doc, 0) + amt
                reasons.append(None)
        yield pdf[["allocation_id", "payment_id", "target_kind", "target_id", "amount"]].assign(reason=pd.Series(reasons, pdf.index, object))


FOLD_SCHEMA = ("allocation_id long, payment_id long, target_kind string, target_id long, amount decimal(18,2), "
               "reason string")


def allocate_payments(allocs: DataFrame, pays: DataFrame, invoices: DataFrame, bills: DataFrame) -> DataFrame:
    """Validate allocations and apply them in allocation-id order.

    Static checks (targets, unknown ids, tenant, document state) are joins.
    A payment or document with room for all its allocations can reject none, so
    allocations between two of these are applied at once.  Among the others a
    payment's and a document's accepted totals depend on each other: they are
    brought together by connected component of overdrawn payments and documents, and
    each task folds its components in one pass that holds only the totals.
    """
    a = allocs.select(F.col("id").alias("allocation_id"), "org_id", "payment_id", "ar_invoice_id", "ap_bill_id",
                      F.col("allocated_amount").alias("amount"), "target")
    a = a.select("*", F.when(F.col("target") == "invoice", "invoice").when(F.col("target") == "bill", "bill")
                 .alias("target_kind"),
                 F.when(F.col("target") == "invoice", F.col("ar_invoice_id"))
                 .when(F.col("target") == "bill", F.col("ap_bill_id")).alias("target_id"))
    p = pays.select(F.col("id").alias("payment_id"), F.col("org_id").alias("_p_org"), F.col("amount").alias("_p_amount"))
    docs = (invoices.select(F.lit("invoice").alias("target_kind"), F.col("id").alias("target_id"),
                            F.col("org_id").alias("_t_org"), F.col("status").alias("_t_status"),
                            F.col("total_amount").alias("_t_total"))
            .unionByName(bills.select(F.lit("bill").alias("target_kind"), F.col("id").alias("target_id"),
                                      F.col("org_id").alias("_t_org"), F.col("status").alias("_t_status"),
                                      F.col("total_amount").alias("_t_total"))))
    j = a.join(p, "payment_id", "left").join(docs, ["target_kind", "target_id"], "left")
    both = F.col("ar_invoice_id").isNotNull() & F.col("ap_bill_id").isNotNull()
    reason = (F.when(both, "both_targets").when(F.col("target") == "invalid", "no_target")
              .when(F.col("_p_amount").isNull(), "unknown_payment")
              .when(F.col("_t_total").isNull(), "unknown_target")
              .when(~(F.col("org_id").eqNullSafe(F.col("_p_org")) & F.col("org_id").eqNullSafe(F.col("_t_org"))),
                    "tenant_mismatch")
              .when(F.col("_t_status").isin("draft", "cancelled"), "draft_or_cancelled"))
    base = cut_lineage(j.select("allocation_id", "payment_id", "target_kind", "target_id", "amount",
                                F.col("_p_amount").cast("decimal(28,2)").alias("pay_cap"),
                                F.col("_t_total").cast("decimal(28,2)").alias("doc_cap"),
                                reason.alias("static_reason")))
    valid = base.where(F.col("static_reason").isNull()).select(
        "*", F.concat(F.lit("p:"), F.col("payment_id").cast("string")).alias("_pn"),
        F.concat_ws(":", "target_kind", F.col("target_id").cast("string")).alias("_dn"))
    # a payment or document that has room for all its allocations rejects none of them, so it links nothing
    wanted = F.sum(F.greatest(F.col("amount"), F.lit(0)))
    full_p = valid.groupBy("_pn").agg((wanted > F.first("pay_cap")).alias("_full_p"))
    full_d = valid.groupBy("_dn").agg((wanted > F.first("doc_cap")).alias("_full_d"))
    valid = cut_lineage(valid.join(full_p, "_pn").join(full_d, "_dn"))
    tight = valid.where("_full_p OR _full_d").withColumn("_node", F.when(F.col("_full_p"), F.col("_pn")).otherwise(F.col("_dn")))
    comp = connected_components(tight.where("_full_p AND _full_d"), "_pn", "_dn")
    grouped = tight.join(comp.withColumnRenamed("node", "_node"), "_node", "left").withColumn(
        "_component", F.coalesce("label", "_node"))
    ship_package(allocs.sparkSession)
    folded = grouped.select("_component", "allocation_id", "payment_id", "target_kind", "target_id", "amount",
                            "pay_cap", "doc_cap").repartition("_component").sortWithinPartitions("allocation_id").mapInPandas(
                                _fold_allocations, FOLD_SCHEMA)
    rejected = base.where(F.col("static_reason").isNotNull()).select(
        "allocation_id", "payment_id", "target_kind", "target_id", "amount", F.col("static_reason").alias("reason"),
        F.lit(None).cast("decimal(28,2)").alias("new_paid"))
    fitting = valid.where("NOT _full_p AND NOT _full_d").select(
        "allocation_id", "payment_id", "target_kind", "target_id", "amount", F.lit(None).cast("string").alias("reason"))
    decided = folded.unionByName(fitting)
    so_far = Window.partitionBy("target_kind", "target_id").orderBy("allocation_id").rowsBetween(Window.unboundedPreceding, 0)
    paid = F.sum(F.when(F.col("reason").isNull(), F.col("amount"))).over(so_far).cast("decimal(28,2)")
    out = decided.withColumn("new_paid", paid).unionByName(rejected)
    return out.select("allocation_id", "payment_id", "target_kind", "target_id", "amount",
                      F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("outcome"), "reason",
                      F.when(F.col("reason").isNull(), F.col("new_paid")).alias("new_paid"))


def roll_up_paid(applied: DataFrame, docs: DataFrame, kind: str) -> DataFrame:
    """paid_amount and status of invoices or bills after the applied allocations; documents without one stay as they are."""
    sums = applied.where((F.col("outcome") == "applied") & (F.col("target_kind") == kind)).groupBy(
        F.col("target_id").alias("id")).agg(F.sum("amount").alias("applied_amount"))
    j = docs.join(sums, "id", "left")
    touched = F.col("applied_amount").isNotNull()
    paid = F.when(touched, F.col("applied_amount")).otherwise(F.col("paid_amount")).cast("decimal(28,2)")
    status = (F.when(touched & (F.col("applied_amount") >= F.col("total_amount")), "paid")
              .when(touched & (F.col("applied_amount") > 0), "partial").otherwise(F.col("status")))
    return j.select("id", "org_id", "total_amount", paid.alias("paid_amount"), status.alias("status"))


# ---------------------------------------------------------------- bulk import

def bulk_import_validate(inv_cur: DataFrame, parties: DataFrame, cut=dt.date(2024, 7, 1)) -> DataFrame:
    c = lit_date(as_date(cut))
    norm_no = F.upper(F.trim("invoice_no"))
    batch = inv_cur.where(F.col("issue_date") >= c).withColumn("_no", norm_no)
    existing = inv_cur.where(F.col("issue_date") < c).select("org_id", norm_no.alias("_no")).distinct() \
        .withColumn("_exists", F.lit(True))
    counts = batch.groupBy("org_id", "_no").agg(F.count(F.lit(1)).alias("_n"))
    custs = parties.where(F.col("kind") == "customer").select(
        F.col("id").alias("customer_id"), F.col("org_id").alias("_c_org"), F.lit(True).alias("_is_cust"))
    j = (batch.join(counts, ["org_id", "_no"], "left").join(existing, ["org_id", "_no"], "left")
         .join(custs, (batch["customer_id"] == custs["customer_id"]) & (batch["org_id"] == custs["_c_org"]), "left")
         .drop(custs["customer_id"]))
    result = (F.when(F.col("org_id").isNull(), "missing_org")
              .when(F.col("customer_id").isNull() | F.col("_is_cust").isNull(), "missing_customer")
              .when(F.col("total_amount") <= 0, "bad_amount")
              .when(F.col("_n") > 1, "duplicate_in_batch")
              .when(F.col("_exists"), "duplicate_existing").otherwise("ok"))
    return j.select("id", "org_id", "invoice_no", result.alias("result"))


def import_summary(results: DataFrame) -> DataFrame:
    return results.groupBy("result").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- builders

def _bank_and_payments(lake: Lake):
    return bank_fact(lake), payments(lake)


def build_link_bank_payment(spark, data_dir: str) -> DataFrame:
    fb, pay = _bank_and_payments(Lake(spark, data_dir))
    return link_bank_payment(fb, pay)


def build_unmatched_bank(spark, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    fb, pay = _bank_and_payments(Lake(spark, data_dir))
    return unmatched_bank(link_bank_payment(fb, pay), fb, as_of)


def build_reconciliation_status(spark, data_dir: str) -> DataFrame:
    fb, pay = _bank_and_payments(Lake(spark, data_dir))
    return reconciliation_status(link_bank_payment(fb, pay))


def build_dq_match_rate(spark, data_dir: str) -> DataFrame:
    fb, pay = _bank_and_payments(Lake(spark, data_dir))
    return match_rate(link_bank_payment(fb, pay))


def build_auto_match(spark, data_dir: str, day=AUTO_MATCH_DAY, tolerance: float = 1000.0) -> DataFrame:
    lake = Lake(spark, data_dir)
    return auto_match(bank_fact(lake), fact_payments(payments(lake)), day, tolerance)


def build_link_order_payment(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return link_order_payment(sales_lines(lake), payments(lake, keep_extra=("product_id",)))


def build_link_order_shipment(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return link_order_shipment(payments(lake), shipments(lake))


def build_allocate_payments(spark, data_dir: str, write: bool = True) -> DataFrame:
    lake = Lake(spark, data_dir)
    inv = st.app_invoices_current(lake.app_invoices)
    bills = st.ap_bills_current(lake.ap_bills)
    out = allocate_payments(st.allocations_current(lake.payment_allocations),
                            st.app_payments_current(lake.app_payments), inv, bills)
    if write:
        path = new_work_path(spark, "allocate_payments")
        out.write.parquet(f"{path}/outcomes")
        stored = spark.read.parquet(f"{path}/outcomes")
        roll_up_paid(stored, inv, "invoice").write.parquet(f"{path}/invoices")
        roll_up_paid(stored, bills, "bill").write.parquet(f"{path}/bills")
        return stored
    return out


def build_bulk_import_validate(spark, data_dir: str, cut=dt.date(2024, 7, 1), write: bool = True) -> DataFrame:
    lake = Lake(spark, data_dir)
    inv = st.app_invoices_current(lake.app_invoices)
    res = bulk_import_validate(inv, lake.parties, cut)
    if write:
        path = new_work_path(spark, "bulk_import")
        res.write.parquet(f"{path}/results")
        stored = spark.read.parquet(f"{path}/results")
        import_summary(stored).write.parquet(f"{path}/summary")
        ok = stored.where(F.col("result") == "ok").select("id")
        inv.join(ok, "id", "left_semi").write.parquet(f"{path}/imported")
        return stored
    return res


def build_match_review_queue(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    pay = cut_lineage(payments(lake))
    return match_review_queue(link_bank_payment(bank_fact(lake), pay), lake.match_reviews, pay)


def build_order_to_cash(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return order_to_cash(lake.shop_orders, st.load_code_maps(lake.code_maps), lake.fx_rates, bank_fact(lake))
