"""Exact deduplication against a persistent digest index.

The index is a Parquet table of one row per distinct text, bucketed and sorted
by the text's SHA-256.  A new batch is reduced to its distinct digests, those
are anti-joined with the index by sort-merge, and only the new ones are
appended.  Texts never enter a shuffle, only their digests do.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored, text_or_empty


class DigestIndex:
    """Digests of all texts seen so far, with the id of the row that stays for each.

    ``path`` is a folder on shared storage.  Opening an existing folder continues
    that index; ``buckets`` must then be the number it was created with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Decide on every row of ``docs`` and append the digests not seen before.

        Null text counts as empty.  Of equal texts in a batch the largest id stays;
        a text that the index knows already belongs to the id stored there.  Of rows
        that repeat both id and text one is kept.  A null id stays only where no row
        of that text has an id.  Running a batch again gives the same decisions.

        Returns doc_id, keep_id, group_size (rows of this batch with that text),
        kept and text_sha256 for each row.
        """
        rows = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                                  F.sha2(text_or_empty(text), 256).alias("digest")), "digests")
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("batch_id"), F.count("*").alias("group_size"))
        fresh = groups.join(self.read().hint("merge"), "digest", "left_anti")
        (fresh.select("digest", F.col("batch_id").alias("keep_id"))
         .repartition(self.buckets, "digest").write.insertInto(self.table))
        known = groups.join(self.read().hint("merge"), "digest").select("digest", "keep_id", "group_size")
        copy = F.row_number().over(Window.partitionBy("digest", "doc_id").orderBy(F.lit(0)))
        return (rows.withColumn("copy", copy).join(known, "digest")
                .select("doc_id", "keep_id", "group_size",
                        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                        F.col("digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each text new to the index."""
    row = lambda digest, number: F.concat_ws(":", digest, number.cast("long").cast("string"))
    kept = index.add(docs, doc_id, text).where("kept").select(row(F.col("text_sha256"), F.col("keep_id")).alias("__kept"))
    rows = docs.withColumn("__row", row(F.sha2(text_or_empty(text), 256), F.col(doc_id)))
    return rows.join(kept, F.col("__row") == F.col("__kept"), "left_semi").dropDuplicates(["__row"]).drop("__row")
