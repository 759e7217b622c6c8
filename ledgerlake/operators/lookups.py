"""Lookups against small seed tables: code maps and exchange rates.

Seeds are fixed-size reference tables.  They are broadcast only after their
size is checked (``bounded_broadcast``); beyond the bound the join is left
to the planner (sort-merge or shuffled hash join under AQE), so a seed that
unexpectedly grows slows the job down instead of failing executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import col, norm_code

BROADCAST_ROW_LIMIT = 100_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan (file sizes for scans, exact for local data).

    This is the statistic Spark itself compares with the broadcast threshold;
    reading it plans the query but runs no job.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast hint only when the estimated size is within ``max_bytes``.

    Beyond the bound no hint is given and the planner keeps a shuffled join
    (sort-merge or shuffled hash under adaptive execution), so a seed that
    unexpectedly grows slows the job instead of exhausting executor memory.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


# ------------------------------------------------------------------ code maps

def normalise_code_maps(code_maps: DataFrame) -> DataFrame:
    """One row per (map_name, lower-cased trimmed source code).

    Case and padding variants of a code collapse; when they disagree the
    smallest target_code, then attribute, wins.  Rows without a target are
    dropped.  Joining on the result can never multiply rows.
    """
    rows = (code_maps
            .where(F.col("target_code").isNotNull() & F.col("source_code").isNotNull())
            .select(F.trim("map_name").alias("map_name"),
                    norm_code("source_code").alias("code"),
                    F.col("target_code"), F.col("attribute")))
    best = rows.groupBy("map_name", "code").agg(
        F.min(F.struct("target_code", "attribute")).alias("_m"))
    return best.select("map_name", "code", "_m.target_code", "_m.attribute")


def code_map(maps: DataFrame, name: str) -> DataFrame:
    """The rows of one normalised map, ready for a bounded broadcast join."""
    return bounded_broadcast(maps.where(F.col("map_name") == name).select("code", "target_code", "attribute"))


def lookup_code(df: DataFrame, maps: DataFrame, name: str, source, target_out: str,
                attribute_out: str | None = None, default: str | None = None,
                attribute_default: str | None = None) -> DataFrame:
    """Left join a case- and space-insensitive code lookup onto ``df``.

    Written as select / join / select so the plan is built in three steps
    whatever the number of output columns.
    """
    key, tgt, att = f"_k_{target_out}", f"_t_{target_out}", f"_a_{target_out}"
    m = code_map(maps, name).select(F.col("code").alias(key), F.col("target_code").alias(tgt),
                                    F.col("attribute").alias(att))
    keep = [c for c in df.columns if c not in (target_out, attribute_out)]
    joined = df.select(*keep, norm_code(col(source)).alias(key)).join(m, key, "left")
    out = [F.col(c) for c in keep]
    out.append((F.col(tgt) if default is None else F.coalesce(F.col(tgt), F.lit(default))).alias(target_out))
    if attribute_out:
        a = F.col(att) if attribute_default is None else F.coalesce(F.col(att), F.lit(attribute_default))
        out.append(a.alias(attribute_out))
    return joined.select(*out)


def assign_by_position(df: DataFrame, key, lookup: DataFrame, order_col: str, out_cols) -> DataFrame:
    """Attach the lookup row numbered ``(key mod n) + 1`` in ``order_col`` order.

    The numbers need one ordered pass over the lookup; the lookup is broadcast
    up to ``BROADCAST_ROW_LIMIT`` rows and joined as the planner decides beyond.
    """
    n_lookup = lookup.count()
    numbered = lookup.withColumn("_pos", F.row_number().over(Window.orderBy(order_col))).select("_pos", *out_cols)
    if n_lookup <= BROADCAST_ROW_LIMIT:
        numbered = F.broadcast(numbered)
    return (df.withColumn("_pos", (F.pmod(col(key), F.lit(max(1, n_lookup))) + 1).cast("int"))
            .join(numbered, "_pos", "left").drop("_pos"))


# ------------------------------------------------------------------ exchange rates

def clean_rates(fx: DataFrame) -> DataFrame:
    """Upper-cased currency, non-NULL rate, one rate per (currency, effective_date)."""
    return (fx.where(F.col("rate_to_vnd").isNotNull() & F.col("effective_date").isNotNull())
            .select(F.upper(F.trim("currency")).alias("currency"), "effective_date", "rate_to_vnd")
            .groupBy("currency", "effective_date").agg(F.max("rate_to_vnd").alias("rate_to_vnd")))


def rate_intervals(fx: DataFrame) -> DataFrame:
    """Validity interval [valid_from, valid_to) of each rate (seed-sized window)."""
    r = clean_rates(fx)
    w = Window.partitionBy("currency").orderBy("effective_date")
    return r.select("currency", F.col("effective_date").alias("valid_from"),
                    F.lead("effective_date").over(w).alias("valid_to"), "rate_to_vnd")


def with_rate_asof(df: DataFrame, fx: DataFrame, currency, on_date, out: str = "fx_rate",
                   base: str = "VND") -> DataFrame:
    """Rate in force on a date: latest effective_date <= date; VND -> 1; none -> NULL.

    An equi-join on currency with the interval as a residual condition, the
    rate side broadcast after its size check; each row matches at most one
    interval, so rows never multiply.
    """
    iv = bounded_broadcast(rate_intervals(fx)).select(
        F.col("currency").alias("_fx_ccy"), F.col("valid_from").alias("_fx_from"),
        F.col("valid_to").alias("_fx_to"), F.col("rate_to_vnd").alias("_fx_rate"))
    keep = [c for c in df.columns if c != out]
    tmp = df.select(*keep, col(currency).alias("_fx_key"), col(on_date).alias("_fx_d"))
    cond = ((F.col("_fx_key") == F.col("_fx_ccy")) & (F.col("_fx_d") >= F.col("_fx_from"))
            & (F.col("_fx_to").isNull() | (F.col("_fx_d") < F.col("_fx_to"))))
    rate = F.when(F.col("_fx_key") == base, F.lit(1.0)).otherwise(F.col("_fx_rate"))
    return tmp.join(iv, cond, "left").select(*keep, rate.alias(out))


def latest_rates(fx: DataFrame) -> DataFrame:
    """Newest non-NULL rate per currency, whatever the transaction date."""
    r = clean_rates(fx)
    best = r.groupBy("currency").agg(F.max(F.struct("effective_date", "rate_to_vnd")).alias("_r"))
    return best.select("currency", F.col("_r.rate_to_vnd").alias("rate_to_vnd"))


def with_latest_rate(df: DataFrame, fx: DataFrame, currency, out: str = "fx_rate",
                     base: str = "VND") -> DataFrame:
    lr = bounded_broadcast(latest_rates(fx)).select(
        F.col("currency").alias("_fx_ccy"), F.col("rate_to_vnd").alias("_fx_rate"))
    keep = [c for c in df.columns if c != out]
    tmp = df.select(*keep, col(currency).alias("_fx_key"))
    rate = F.when(F.col("_fx_key") == base, F.lit(1.0)).otherwise(F.col("_fx_rate"))
    return tmp.join(lr, F.col("_fx_key") == F.col("_fx_ccy"), "left").select(*keep, rate.alias(out))
