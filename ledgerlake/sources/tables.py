"""Reading raw tables and writing results.

``Lake`` resolves table names under one data folder and reads each with its
declared schema, so column pruning and filter pushdown reach the Parquet
scan.  Sinks write partitioned Parquet; tables that a job appends to or merges
into are tables of Spark's catalog, partitioned by the hash of their key.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage, new_work_path
from ledgerlake.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of a raw table: ``<dir>/<name>.parquet`` (file or folder of files)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_bronze(spark: SparkSession, path, schema) -> DataFrame:
    """Parquet scan with a declared schema (one path or a list of same-layout paths)."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(schema).parquet(*paths)


class Lake:
    """Raw tables of one data folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_bronze(self.spark, table_path(self.data_dir, name), SCHEMAS[name])
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


# ---------------------------------------------------------------- sinks

def write_partitioned(df: DataFrame, path: str, partition_cols, mode: str = "overwrite", rebalance: bool = True, compression: str | None = None) -> str:
    """Write Parquet partitioned by the given columns.

    Rows are first rebalanced by the partition values: small partitions are
    written by one task instead of one file per upstream task, and adaptive
    execution splits a large day or month over as many tasks as its size needs.  With dynamic partition overwrite
    only the partitions present in ``df`` are replaced, so rerunning one day
    or month is idempotent and other partitions stay.  ``rebalance=False`` is for rows that
    the caller has rebalanced already.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    rows = df.hint("rebalance", *cols) if rebalance else df
    rows.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path, compression=compression)
    return path


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


_BUCKET = "_bucket"


class StoredTable:
    """A table of Spark's catalog that successive runs of a job append to or merge into.

    With ``keys``, rows lie in partitions by the hash of their key.  A merge then overwrites only the
    partitions that hold a changed key.  ``buckets`` sets their number: one is what a single changed
    row makes a merge rewrite.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, keys=(), buckets: int = 16):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        self.keys = [keys] if isinstance(keys, str) else list(keys)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name).drop(_BUCKET)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_BUCKET, F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")) if self.keys else rows

    def create(self, rows: DataFrame) -> DataFrame:
        """Make the table with these rows."""
        writer = self._with_bucket(rows).hint("rebalance", *([_BUCKET] if self.keys else [])).write.option("path", self.path)
        if self.keys:  # the option stays with the table, whatever the session's setting
            writer = writer.partitionBy(_BUCKET).option("partitionOverwriteMode", "dynamic")
        writer.saveAsTable(self.name)
        return self.read()

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows; the stored ones are neither read nor written."""
        self._with_bucket(rows.select(*self.read().columns)).write.insertInto(self.name)
        return self.read()

    def merge(self, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in place of all stored rows with their keys."""
        rows = cut_lineage(self._with_bucket(rows.select(*self.read().columns)))
        touched = [r[0] for r in rows.select(_BUCKET).distinct().collect()]  # at most as many as there are buckets
        if touched:
            same_key = None
            keys = rows.select(*[F.col(k).alias(f"_new_{k}") for k in self.keys]).distinct()
            for k in self.keys:
                equal = F.col(k).eqNullSafe(F.col(f"_new_{k}"))
                same_key = equal if same_key is None else same_key & equal
            kept = self.spark.table(self.name).where(F.col(_BUCKET).isin(touched)).join(keys, same_key, "left_anti")
            kept.unionByName(rows).hint("rebalance", _BUCKET).write.insertInto(self.name, overwrite=True)
        return self.read()


def new_table(spark: SparkSession, name: str, keys=()) -> StoredTable:
    """A table not stored yet, under a name and in a folder of its own."""
    path = new_work_path(spark, name)
    return StoredTable(spark, f"{name}_{path.rsplit('/', 1)[-1]}", path, keys)


def read_if_any(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet rows at ``path``, or none where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
