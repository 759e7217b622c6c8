"""Dimensions: calendar, seed-based code dimensions, customers, products,
locations, macro indicators and the type-2 AR customer history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import (as_date, blank_to_null, date_key, int_before_dot, iso_weekday,
                                          lit_date, md5_text, month_start_from_yyyymm, norm_code)
from ledgerlake.operators.lookups import bounded_broadcast
from ledgerlake.plans import staging as st
from ledgerlake.plans.facts import ar_invoices
from ledgerlake.session import cut_lineage
from ledgerlake.sources import payloads
from ledgerlake.sources.tables import Lake, StoredTable, new_table

CALENDAR_START = dt.date(2023, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)


# ---------------------------------------------------------------- calendar

def holidays(code_maps: DataFrame) -> DataFrame:
    """Holiday dates from the seed, one row per date (repeats collapse)."""
    h = code_maps.where(F.trim("map_name") == "holiday").select(
        F.try_to_date(F.trim("source_code"), "yyyy-MM-dd").alias("date"), F.col("target_code"))
    return h.where(F.col("date").isNotNull()).groupBy("date").agg(F.min("target_code").alias("holiday_name"))


def dim_date(spark, start=CALENDAR_START, end=CALENDAR_END, code_maps: DataFrame | None = None) -> DataFrame:
    """One row per day in [start, end] with ISO attributes, period flags and holidays.

    The day list is generated from the two bounds, so its size depends on
    the range only.
    """
    days = spark.range(1).select(F.explode(F.sequence(lit_date(as_date(start)), lit_date(as_date(end)),
                                                      F.expr("INTERVAL 1 DAY"))).alias("date"))
    return calendar_for_days(days, code_maps)


def calendar_for_days(days: DataFrame, code_maps: DataFrame | None = None) -> DataFrame:
    """Calendar attributes for a frame of distinct ``date`` values."""
    d = F.col("date")
    cal = days.select(
        date_key("date").alias("date_key"), "date", F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day"), iso_weekday(d).alias("iso_weekday"),
        F.weekofyear(d).alias("iso_week"), F.dayofyear(d).alias("day_of_year"))
    cal = cal.withColumn("is_weekend", F.col("iso_weekday") >= 6).withColumn(
        "is_month_end", F.last_day(d) == d)
    if code_maps is None:
        return cal.withColumn("is_holiday", F.lit(False)).withColumn("holiday_name", F.lit(None).cast("string"))
    hol = bounded_broadcast(holidays(code_maps))
    cal = cal.join(hol, "date", "left")
    return cal.select(
        "date_key", "date", "year", "quarter", "month", "day", "iso_weekday", "iso_week", "day_of_year",
        "is_weekend", "is_month_end", F.col("holiday_name").isNotNull().alias("is_holiday"), "holiday_name")


# ---------------------------------------------------------------- seed dimensions

def _seed_targets(code_maps: DataFrame, name: str, key_expr) -> DataFrame:
    rows = code_maps.where((F.trim("map_name") == name) & F.col("target_code").isNotNull())
    return rows.select(key_expr.alias("code"), F.col("attribute")).groupBy("code").agg(
        F.min("attribute").alias("attribute"))


def dim_channel(code_maps: DataFrame) -> DataFrame:
    t = _seed_targets(code_maps, "channel", F.upper(F.trim("target_code")))
    return t.select(F.col("code").alias("channel_code"), F.col("attribute").alias("channel_class"),
                    F.coalesce(F.col("attribute") == "online", F.lit(False)).alias("is_online"))


def dim_carrier(code_maps: DataFrame) -> DataFrame:
    t = _seed_targets(code_maps, "carrier", F.upper(F.trim("target_code")))
    other = t.sparkSession.createDataFrame([("OTHER", "standard")], "code string, attribute string")
    t = t.unionByName(other.join(t, "code", "left_anti"))
    return t.select(F.col("code").alias("carrier_code"), F.col("attribute").alias("service_level"),
                    st.promised_days(F.lower(F.col("attribute"))).alias("promised_days"))


def dim_payment_method(code_maps: DataFrame) -> DataFrame:
    t = _seed_targets(code_maps, "payment_method", norm_code("target_code"))
    other = t.sparkSession.createDataFrame([("other", "HIGH")], "code string, attribute string")
    t = t.unionByName(other.join(t, "code", "left_anti"))
    return t.select(F.col("code").alias("method_code"), F.upper(F.col("attribute")).alias("risk_level"),
                    F.col("code").isin("cash", "cod").alias("is_cash_like"))


# ---------------------------------------------------------------- customers and products

def dim_customer(snapshot: DataFrame, orders: DataFrame) -> DataFrame:
    """Type-1 customer dimension; each source is aggregated per customer before the join."""
    s = (snapshot.select(int_before_dot("customer_id").alias("customer_no"),
                         month_start_from_yyyymm("month").alias("d"))
         .where(F.col("customer_no").isNotNull())
         .groupBy("customer_no").agg(F.min("d").alias("s_first"), F.max("d").alias("s_last"),
                                     F.count(F.lit(1)).alias("sales_line_count")))
    o = (orders.select(int_before_dot("customer_id").alias("customer_no"),
                       int_before_dot("order_id").alias("order_no"),
                       F.to_date("order_date").alias("d"),
                       F.lower(blank_to_null("customer_email")).alias("email"))
         .where(F.col("customer_no").isNotNull()))
    o_orders = o.select("customer_no", "order_no").where(F.col("order_no").isNotNull()).distinct() \
        .groupBy("customer_no").agg(F.count(F.lit(1)).alias("order_count"))
    o_rest = o.groupBy("customer_no").agg(F.min("d").alias("o_first"), F.max("d").alias("o_last"),
                                          F.max("email").alias("email"))
    o_all = o_rest.join(o_orders, "customer_no", "left")
    j = s.join(o_all, "customer_no", "full_outer")
    return j.select(
        "customer_no", md5_text("customer_no").alias("customer_key"),
        F.least("s_first", "o_first").alias("first_seen"), F.greatest("s_last", "o_last").alias("last_seen"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("sales_line_count", F.lit(0)).cast("bigint").alias("sales_line_count"),
        "email", (F.col("customer_no") == 0).alias("is_walk_in"))


def price_band(c) -> F.Column:
    p = F.col(c)
    return (F.when(p.isNull(), "unknown").when(p < 100_000, "low").when(p < 1_000_000, "mid").otherwise("high"))


def dim_product(snapshot: DataFrame, orders: DataFrame) -> DataFrame:
    s = (snapshot.select(F.trim("product_id").alias("product_code"), "net_price")
         .where(F.col("product_code").isNotNull())
         .groupBy("product_code").agg(F.max("net_price").alias("max_unit_price")))
    o = (orders.select(F.trim("product_id").alias("product_code"), F.trim("product_category").alias("cat"))
         .where(F.col("product_code").isNotNull())
         .groupBy("product_code").agg(F.max("cat").alias("category")))
    j = s.join(o, "product_code", "full_outer")
    return j.select("product_code", md5_text("product_code").alias("product_key"), "category",
                    "max_unit_price", price_band("max_unit_price").alias("price_band"))


# ---------------------------------------------------------------- locations and indicators

REGION_CODES = {"North": "N", "Central": "C", "South": "S"}
MAJOR_CITY_TYPE = "thanh pho trung uong"


def dim_location(provinces: DataFrame) -> DataFrame:
    """District dimension from exploded province payloads."""
    rc = None
    for name, code in REGION_CODES.items():
        rc = F.when(F.col("region") == name, code) if rc is None else rc.when(F.col("region") == name, code)
    d = provinces.where(F.col("district_code").isNotNull())
    d = d.groupBy("district_code").agg(F.max(F.struct(
        "province_code", "province_name", "district_name", "region", "province_type")).alias("_d"))
    d = d.select("district_code", "_d.*")
    return d.select("district_code", md5_text("district_code").alias("location_key"), "province_code",
                    "province_name", "district_name", "region", rc.alias("region_code"),
                    F.coalesce(F.col("province_type") == MAJOR_CITY_TYPE, F.lit(False)).alias("is_major_city"))


# Indicator codes pivoted into macro columns.
MACRO_INDICATORS = {"gdp_growth": "NY.GDP.MKTP.KD.ZG", "inflation": "FP.CPI.TOTL.ZG",
                    "unemployment": "SL.UEM.TOTL.ZS"}


def macro_indicators(indicators: DataFrame, country: str = "VN") -> DataFrame:
    """Yearly pivot of three indicators with change over the previous calendar year."""
    vn = indicators.where(F.col("country_code") == country)
    aggs = [F.max(F.when(F.col("indicator_code") == code, F.col("value"))).alias(name)
            for name, code in MACRO_INDICATORS.items()]
    piv = vn.groupBy("year").agg(*aggs)
    prev = piv.select((F.col("year") + 1).alias("year"),
                      *[F.col(n).alias(f"_prev_{n}") for n in MACRO_INDICATORS])
    j = piv.join(prev, "year", "left")
    completeness = sum(F.col(n).isNotNull().cast("int") for n in MACRO_INDICATORS)
    return j.select("year", *MACRO_INDICATORS.keys(),
                    *[(F.col(n) - F.col(f"_prev_{n}")).alias(f"{n}_change") for n in MACRO_INDICATORS],
                    completeness.cast("int").alias("completeness"))


def assign_location(pay: DataFrame, locations: DataFrame) -> DataFrame:
    """Deterministic district per payment: the (payment_id mod n) + 1-th district by code."""
    from ledgerlake.operators.lookups import assign_by_position
    out = assign_by_position(pay.select("payment_id"), "payment_id", locations, "district_code",
                             ["district_code", "province_name", "region"])
    return out


# ---------------------------------------------------------------- SCD2 AR customer

SCD2_ATTRS = ["invoice_count", "total_vnd", "paid_count", "avg_days_to_clear", "late_30_count",
              "late_60_count", "risk_segment"]


def ar_customer_snapshot(stg_ar: DataFrame, as_of) -> DataFrame:
    """Lifetime invoice behaviour of each customer as of a date."""
    a = lit_date(as_of_d := as_date(as_of))
    rows = stg_ar.where(F.col("posting_date") <= a)
    cleared = F.col("clear_date").isNotNull() & (F.col("clear_date") <= a)
    late = F.datediff("clear_date", "due_date")
    snap = rows.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("amount_vnd").alias("total_vnd"),
        F.count(F.when(cleared, 1)).alias("paid_count"),
        F.round(F.avg(F.when(cleared, F.col("days_to_clear"))), 2).alias("avg_days_to_clear"),
        F.count(F.when(cleared & (late > 30), 1)).alias("late_30_count"),
        F.count(F.when(cleared & (late > 60), 1)).alias("late_60_count"))
    snap = snap.withColumn("risk_segment", F.when(F.col("late_60_count") > 0, "HIGH")
                           .when(F.col("late_30_count") > 0, "MEDIUM").otherwise("LOW"))
    return snap.withColumn("as_of", F.lit(as_of_d))


def attribute_hash(cols) -> F.Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


def scd2_merge(stored: DataFrame | None, snapshot: DataFrame, key: str, attrs, as_of) -> DataFrame:
    """One type-2 step: open a new version for every key whose attributes changed.

    ``stored`` holds all versions (``version``, ``effective_from``,
    ``effective_to``, ``is_current``, ``attr_hash``); current rows are compared
    with the snapshot by attribute hash, changed current rows are closed at
    ``as_of`` and the new versions appended.  Unchanged keys keep their rows.
    """
    a = F.lit(as_date(as_of))
    snap = snapshot.withColumn("attr_hash", attribute_hash(attrs))
    if stored is None:
        return snap.select(key, F.lit(1).alias("version"), a.alias("effective_from"),
                           F.lit(None).cast("date").alias("effective_to"), F.lit(True).alias("is_current"),
                           *attrs, "attr_hash")
    cur = stored.where("is_current").select(key, F.col("version").alias("_cur_version"),
                                            F.col("attr_hash").alias("_cur_hash"))
    cmp = snap.join(cur, key, "left")
    changed = cmp.where(F.col("_cur_hash").isNull() | (F.col("_cur_hash") != F.col("attr_hash")))
    new_rows = changed.select(key, (F.coalesce(F.col("_cur_version"), F.lit(0)) + 1).alias("version"),
                              a.alias("effective_from"), F.lit(None).cast("date").alias("effective_to"),
                              F.lit(True).alias("is_current"), *attrs, "attr_hash")
    closing = changed.where(F.col("_cur_version").isNotNull()).select(
        key, F.col("_cur_version").alias("version"), F.lit(True).alias("_close"))
    old = stored.join(closing, [key, "version"], "left")
    old = old.select(key, "version", "effective_from",
                     F.when(F.col("_close"), a).otherwise(F.col("effective_to")).alias("effective_to"),
                     F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
                     *attrs, "attr_hash")
    return old.unionByName(new_rows)


def quarter_starts(first=dt.date(2023, 4, 1), last=dt.date(2025, 1, 1)) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        m = d.month + 3
        d = dt.date(d.year + (m - 1) // 12, (m - 1) % 12 + 1, 1)
    return out


def dim_ar_customer_scd2(spark, stg_ar: DataFrame, run_dates, table: StoredTable) -> DataFrame:
    """Run the SCD2 step at each date; only the versions of customers that changed are written."""
    stg_ar = stg_ar.select("customer_code", "posting_date", "clear_date", "due_date", "amount_vnd",
                           "days_to_clear")
    for d in run_dates:
        snap = ar_customer_snapshot(stg_ar, d).drop("as_of")
        if not table.exists():
            table.create(scd2_merge(None, snap, "customer_code", SCD2_ATTRS, d))
            continue
        versions = cut_lineage(scd2_merge(table.read(), snap, "customer_code", SCD2_ATTRS, d))
        changed = versions.where((F.col("effective_from") == F.lit(d)) & F.col("is_current")).select("customer_code")
        table.merge(versions.join(changed, "customer_code", "left_semi"))
    return table.read()


# ---------------------------------------------------------------- builders

def build_dim_date(spark, data_dir: str, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    return dim_date(spark, start, end, Lake(spark, data_dir).code_maps)


def build_dim_channel(spark, data_dir: str) -> DataFrame:
    return dim_channel(Lake(spark, data_dir).code_maps)


def build_dim_carrier(spark, data_dir: str) -> DataFrame:
    return dim_carrier(Lake(spark, data_dir).code_maps)


def build_dim_payment_method(spark, data_dir: str) -> DataFrame:
    return dim_payment_method(Lake(spark, data_dir).code_maps)


def build_dim_customer(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return dim_customer(lake.sales_snapshot, lake.shop_orders)


def build_dim_product(spark, data_dir: str) -> DataFrame:
    lake = Lake(spark, data_dir)
    return dim_product(lake.sales_snapshot, lake.shop_orders)


def build_dim_location(spark, data_dir: str) -> DataFrame:
    return dim_location(payloads.explode_provinces(Lake(spark, data_dir).api_payloads))


def build_macro_indicators(spark, data_dir: str) -> DataFrame:
    return macro_indicators(payloads.parse_indicators(Lake(spark, data_dir).api_payloads))


def build_assign_location(spark, data_dir: str) -> DataFrame:
    from ledgerlake.plans.facts import payments
    lake = Lake(spark, data_dir)
    locs = dim_location(payloads.explode_provinces(lake.api_payloads))
    return assign_location(payments(lake), locs)


def build_dim_ar_customer_scd2(spark, data_dir: str, run_dates=None) -> DataFrame:
    run_dates = run_dates or quarter_starts()
    table = new_table(spark, "dim_ar_customer_scd2", "customer_code")
    out = dim_ar_customer_scd2(spark, ar_invoices(Lake(spark, data_dir)), run_dates, table)
    return out.select("customer_code", "version", "effective_from", "effective_to", "is_current", *SCD2_ATTRS)
