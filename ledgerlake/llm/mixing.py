"""Mixing sources to target weights, with DataFrame operations alone.

Every document gets a random key from a hash.  Within a source, documents are
ordered by that key in ranges; sums per range give each range its start, and a
running sum inside the range gives each document its own.  The source is cut at
its budget of words: documents before the cut are taken once more than those
after it, and a source below its budget is repeated as whole epochs first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import WORD, text_or_empty


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """Budget of each source: ``__source``, ``source_size``, ``target``.

    Sources in code-point order (null last) take the weights in turn and share the
    size of all sources.  No target exceeds ``max_repeat`` times its source; what that
    cuts off is shared by weight among the others.  The common level that this ends
    at is found by filling sources in the order in which they reach their bound.
    """
    number = F.row_number().over(Window.orderBy(F.col("__source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number - 1) % len(weights) + 1)
    full = (sizes.withColumn("weight", weight).withColumn("bound", F.col("source_size").cast("double") * max_repeat)
            .withColumn("full_at", F.col("bound") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("__source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = F.sum(F.col("source_size")).over(every) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    return (full.withColumn("level", left / F.sum("weight").over(after))
            .withColumn("target", F.least("bound", F.max("level").over(every) * F.col("weight")))
            .select("__source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeat: int = 3, seed: int = 17,
                doc_id: str = "doc_id", text: str = "text", source: str = "source",
                rows_per_range: int = 5_000) -> DataFrame:
    """``docs`` with ``__size``, ``__source_size``, ``__target`` and ``__taken`` added.

    ``__taken`` is the number of words that the mix takes from the row, repeats
    counted.  The document at the cut gives only the words still missing, so the sum
    over a source is its rounded target.  Null or blank texts have size 0 and give
    nothing.  The result depends on ids, texts and ``seed`` alone; rows that repeat
    both are interchangeable.
    """
    ranges = max(1, math.ceil(docs.count() / rows_per_range))
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) / F.lit(float(2 ** 53))
    rows = (docs.withColumn("__source", F.col(source).cast("string"))
            .withColumn("__size", F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long"))
            .withColumn("__key", key).withColumn("__range", F.floor(F.col("__key") * ranges).cast("int")))
    sums = rows.groupBy("__source", "__range").agg(F.sum("__size").alias("range_size"))
    targets = source_targets(sums.groupBy("__source").agg(F.sum("range_size").alias("source_size")), weights, max_repeat)
    earlier = Window.partitionBy("__source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("__source", "target_source"),
                    F.col("__source").eqNullSafe(F.col("target_source")))
              .select(F.col("__source").alias("__s"), F.col("__range").alias("__r"), F.col("start").alias("__start"),
                      F.col("source_size").alias("__source_size"), F.col("target").alias("__target")))
    within = (Window.partitionBy("__source", "__range").orderBy("__key", F.col(doc_id), "__size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("__target").cast("long")
    epochs = F.when(F.col("__source_size") > 0, F.floor(budget / F.col("__source_size"))).otherwise(F.lit(0))
    begin = F.col("__start") + F.coalesce(F.sum("__size").over(within), F.lit(0))
    rest = budget - F.col("__epochs") * F.col("__source_size") - F.col("__begin")
    return (rows.join(starts, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__range") == F.col("__r")))
            .withColumn("__epochs", epochs).withColumn("__begin", begin)
            .withColumn("__taken", F.col("__epochs") * F.col("__size")
                        + F.greatest(F.lit(0), F.least(F.col("__size"), rest)))
            .select(*[docs[c] for c in docs.columns], "__size", "__source_size", "__target", "__taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: whole documents, repeated as often as the mix takes them.

    The document at a source's cut is given whole, so a source exceeds its target by
    less than one document.  Documents that are not taken, and blank ones, go.
    """
    copies = F.ceil(F.col("__taken") / F.col("__size")).cast("int")
    return (mix_sources(docs, **options).where("__taken > 0")
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns))
