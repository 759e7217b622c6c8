"""Spark session defaults and the shared work folder.

The library never decides where the cluster keeps durable intermediate
data: it reads ``spark.checkpoint.dir`` from the session.  Only a local
session without that setting (unit tests, a laptop) gets a fresh folder
under the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "ledgerlake",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings every job relies on.

    UTC session time zone (all stored timestamps are UTC), adaptive query
    execution with skew-join splitting and partition coalescing.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and stored tables.

    Taken from ``spark.checkpoint.dir``.  When unset and the master is local,
    a new temp folder is created and registered; on a cluster an unset
    setting is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    path = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    # the setting itself is fixed at start-up; the context accepts a folder at run time
    sc.setCheckpointDir(path)
    return path


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the shared work folder."""
    base = checkpoint_dir(spark)
    sep = "" if base.endswith("/") else "/"
    return f"{base}{sep}ledgerlake/{name}/{uuid.uuid4().hex}"


def stored(df, name: str):
    """Write a result to the shared work folder and read it back.

    The work before this point is done once, and Spark knows the size of what it
    reads, so a later join broadcasts it only if it is small.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df):
    """Materialise a DataFrame to the shared checkpoint folder (reliable, not local)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block the shuffle files of a query go when it ends, not when the driver next collects garbage.

    For jobs of many queries that store their results: the disk then holds the shuffles of one query at a time.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs refer to its functions).

    The package is zipped once per Spark application and added with
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="ledgerlake-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "ledgerlake"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for filesystem calls on local paths."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
