"""Parsing fetched reference-data payloads (JSON text) into flat tables.

Parsing is ``from_json`` with declared schemas: invalid JSON yields NULL
and is counted and skipped, never failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DISTRICT = T.StructType([
    T.StructField("code", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("division_type", T.StringType()), T.StructField("codename", T.StringType()),
    T.StructField("province_code", T.LongType())])

PROVINCE = T.StructType([
    T.StructField("code", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("division_type", T.StringType()), T.StructField("codename", T.StringType()),
    T.StructField("phone_code", T.LongType()), T.StructField("region", T.StringType()),
    T.StructField("districts", T.ArrayType(DISTRICT))])

OBSERVATION = T.StructType([
    T.StructField("indicator", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("country", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("countryiso3code", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType())])

_PARSE = {"mode": "PERMISSIVE"}


def parsed_provinces(payloads: DataFrame) -> DataFrame:
    """Province payloads with the parsed object (NULL when invalid or without a code)."""
    p = payloads.where(F.col("source") == "provinces").select(
        "payload_id", "fetched_at", F.from_json("payload", PROVINCE, _PARSE).alias("p"))
    return p.withColumn("valid", F.col("p").isNotNull() & F.col("p.code").isNotNull())


def count_invalid_provinces(payloads: DataFrame) -> DataFrame:
    return parsed_provinces(payloads).where(~F.col("valid")).agg(F.count(F.lit(1)).alias("invalid"))


def explode_provinces(payloads: DataFrame) -> DataFrame:
    """One row per district with its province; the latest fetch of a province wins."""
    p = parsed_provinces(payloads).where("valid")
    latest = p.groupBy(F.col("p.code").alias("province_code")).agg(
        F.max(F.struct("fetched_at", "payload_id", "p")).alias("_l"))
    prov = latest.select("province_code", F.col("_l.p").alias("p"))
    rows = prov.select(
        "province_code", F.trim("p.name").alias("province_name"),
        F.trim("p.division_type").alias("province_type"), F.col("p.phone_code").alias("phone_code"),
        F.trim("p.region").alias("region"), F.explode_outer("p.districts").alias("d"))
    return rows.select(
        "province_code", "province_name", "province_type", "phone_code", "region",
        F.col("d.code").alias("district_code"), F.trim("d.name").alias("district_name"),
        F.trim("d.division_type").alias("district_type"))


def parsed_indicators(payloads: DataFrame) -> DataFrame:
    """Indicator payloads: valid when a two-element array whose second element lists observations."""
    p = payloads.where(F.col("source") == "indicators").select(
        "payload_id", "fetched_at", F.from_json("payload", T.ArrayType(T.StringType()), _PARSE).alias("arr"))
    obs = F.from_json(F.element_at("arr", 2), T.ArrayType(OBSERVATION), _PARSE)
    p = p.withColumn("obs", F.when(F.size("arr") == 2, obs))
    return p.withColumn("valid", F.col("obs").isNotNull())


def count_invalid_indicators(payloads: DataFrame) -> DataFrame:
    return parsed_indicators(payloads).where(~F.col("valid")).agg(F.count(F.lit(1)).alias("invalid"))


def parse_indicators(payloads: DataFrame) -> DataFrame:
    """One row per (indicator, country, year) with a value; the latest fetch wins."""
    p = parsed_indicators(payloads).where("valid")
    rows = p.select("fetched_at", "payload_id", F.explode("obs").alias("o")).select(
        F.col("o.indicator.id").alias("indicator_code"), F.col("o.country.id").alias("country_code"),
        F.col("o.date").try_cast("int").alias("year"), F.col("o.value").alias("value"),
        "fetched_at", "payload_id")
    rows = rows.where(F.col("value").isNotNull())
    best = rows.groupBy("indicator_code", "country_code", "year").agg(
        F.max(F.struct("fetched_at", "payload_id", "value")).alias("_b"))
    return best.select("indicator_code", "country_code", "year", F.col("_b.value").alias("value"),
                       F.col("_b.fetched_at").alias("fetched_at"))


def count_invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Number of province and indicator payloads that could not be used."""
    a = parsed_provinces(payloads).select("valid")
    b = parsed_indicators(payloads).select("valid")
    return a.unionByName(b).agg(F.count(F.when(~F.col("valid"), 1)).alias("invalid"))
