"""Exact percentiles of groups of any size.

Spark's ``percentile`` brings all distinct values of a group into one task.  Here a group with many
rows is narrowed first: its value range is cut into equal parts, the rows of each part are counted, and
only the part that holds the wanted rank is looked at again.  Counting is a small aggregate in every
task, so neither one busy day nor one busy customer has to fit anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import stored

#: Parts that a value range is cut into in one pass.
PARTS = 4096


def _rows_in(rows: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(ranges, keys).where(F.col("__value").between(F.col("__lo"), F.col("__hi")))


def _narrowed(rows: DataFrame, ranges: DataFrame, keys: list[str]) -> DataFrame:
    """For each range those of its parts that hold a wanted rank, from their smallest to their largest value."""
    part = F.floor((F.col("__value") - F.col("__lo")) / (F.col("__hi") - F.col("__lo")) * PARTS)
    counted = _rows_in(rows, ranges, keys).groupBy(*keys, "__below", part.alias("__part")).agg(
        F.min("__value").alias("__lo"), F.max("__value").alias("__hi"), F.count(F.lit(1)).alias("__inside"), F.first("__ranks").alias("__ranks"))
    upto = F.col("__below") + F.sum("__inside").over(Window.partitionBy(*keys, "__below").orderBy("__part"))
    counted = counted.withColumn("__upto", upto).withColumn("__below", F.col("__upto") - F.col("__inside"))
    held = F.filter("__ranks", lambda r: (r >= F.col("__below")) & (r < F.col("__upto")))
    return counted.withColumn("__ranks", held).where(F.size("__ranks") > 0).select(*ranges.columns)


def aggregate_with_percentile(rows: DataFrame, keys: list[str], value: str, share: float, name: str, *others: Column,
                              most_rows: int = 1_000_000) -> DataFrame:
    """One row per group: ``keys``, the aggregates ``others``, and the exact percentile ``name``.

    The percentile of the finite numbers in ``value`` at ``share`` (0 to 1) is interpolated between its two
    neighbours in sorted order.  Rows with a null key, or a value that is null or no number, are left out.  At most ``most_rows`` rows of
    a group are sorted together; larger groups are narrowed by counting until so few are left.
    """
    rows = rows.dropna(subset=[*keys, value]).withColumn("__value", F.col(value).cast("double"))
    stats = stored(rows.groupBy(*keys).agg(*others, F.min("__value").alias("__lo"), F.max("__value").alias("__hi"),
                                           F.count(F.lit(1)).alias("__inside")), "group_statistics")
    place = (F.col("__inside") - 1) * F.lit(share)
    ranges = stats.select(*keys, "__lo", "__hi", "__inside", F.lit(0).cast("long").alias("__below"),
                          F.array_distinct(F.array(F.floor(place), F.ceil(place))).alias("__ranks"))
    rows, several = rows.select(*keys, "__value"), F.col("__lo") < F.col("__hi")
    large = several & (F.col("__inside") > most_rows)
    while not ranges.where(large).isEmpty():
        ranges = stored(ranges.where(~large).unionByName(_narrowed(rows, ranges.where(large), keys)), "percentile_ranges")

    rank = F.col("__below") + F.row_number().over(Window.partitionBy(*keys, "__below").orderBy("__value")) - 1
    sorted_rows = _rows_in(rows, ranges.where(several), keys).withColumn("__rank", rank)
    found = sorted_rows.where(F.array_contains("__ranks", F.col("__rank"))).select(*keys, "__value")
    found = found.unionByName(ranges.where(~several).select(*keys, F.col("__lo").alias("__value")))
    ends = found.groupBy(*keys).agg(F.min("__value").alias("__from"), F.max("__value").alias("__to"))
    between = F.col("__from") + (F.col("__to") - F.col("__from")) * (place - F.floor(place))
    return stats.join(ends, keys).withColumn(name, between).drop("__lo", "__hi", "__inside", "__from", "__to")
