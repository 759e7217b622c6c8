"""Helpers shared by the training-data operators."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_work_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so the
    work before this point is done once and survives the loss of executors.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def blocks(batches: Iterator[pa.RecordBatch], text: str, max_chars: int, max_rows: int = 50_000) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables of up to ``max_chars`` bytes of text; one longer row stands alone."""
    held: list[pa.RecordBatch] = []
    total = rows = 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        start = 0
        for row, size in enumerate(sizes):
            if rows and (total + size > max_chars or rows == max_rows):
                held.append(batch.slice(start, row - start))
                yield pa.Table.from_batches(held)
                held, total, rows, start = [], 0, 0, row
            total, rows = total + int(size), rows + 1
        held.append(batch.slice(start))
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def block_key(data: bytes) -> int:
    """Names a block by its contents, so that a repeated task gives it the same name."""
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def pack_strings(values: list[bytes]) -> bytes:
    """Byte strings as one: their number, their lengths, then their bytes."""
    return struct.pack(f"<I{len(values)}I", len(values), *map(len, values)) + b"".join(values)


def unpack_strings(data: bytes) -> list[bytes]:
    """Inverse of :func:`pack_strings`."""
    (n,) = struct.unpack_from("<I", data)
    at, out = 4 + 4 * n, []
    for size in struct.unpack_from(f"<{n}I", data, 4):
        out.append(data[at:at + size])
        at += size
    return out
