"""CSV bank statement files as typed records: each booking once, unusable records apart with the reason."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage, new_work_path, ship_package
from ledgerlake.sources.tables import Lake

FIELDS = ["booking_id", "booked_at", "amount", "currency", "counterparty", "remittance"]
COLUMNS = ["file_id", "record_no", *FIELDS[:-1], "error"]
_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"((?:[^,\r\n]|\r(?!\n))*)|((?!")(?:[^,\r\n]|\r(?!\n))*))(,|\r?\n|\Z)')


def csv_records(content: str) -> Iterator[list[str] | None]:
    """Fields of each record that isn't an empty line; None for the rest of a text whose last quote never closes."""
    at, fields, size = 1 if content.startswith("\ufeff") else 0, [], len(content)
    while at < size or fields:
        found = _FIELD.match(content, at)
        if found is None:
            yield None
            return
        quoted, after, plain, end = found.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"') + after)
        at = found.end()
        if end != ",":
            if fields != [""] or quoted is not None:
                yield fields
            fields = []


def parse_statements(files: DataFrame) -> DataFrame:
    """One row per record: ``file_id``, ``received_at``, ``record_no`` (from 1), the fields as text and ``complete``.

    The first record of a file names its columns, in any order and case.  A record with another number
    of fields is not complete and has no values.  Other columns of a file are left out.
    """
    ship_package(files.sparkSession)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                records = csv_records(row["content"] or "")
                names = [n.strip().lower() for n in next(records, None) or []]
                place = [names.index(f) if f in names else None for f in FIELDS]
                rows = [r if r is not None and len(r) == len(names) else None for r in records]
                columns = {f: pa.array([r[p] if r and p is not None else None for r in rows], pa.string()) for f, p in zip(FIELDS, place, strict=True)}
                yield pa.RecordBatch.from_pydict({
                    "file_id": pa.array([row["file_id"]] * len(rows), pa.int64()), "received_at": pa.array([row["received_at"]] * len(rows), batch.schema.field("received_at").type),
                    "record_no": pa.array(range(1, len(rows) + 1), pa.int64()), **columns, "complete": pa.array([r is not None for r in rows], pa.bool_())})

    return files.select("file_id", "received_at", "content").mapInArrow(
        parse, f"file_id long, received_at timestamp, record_no long, {', '.join(f'{f} string' for f in FIELDS)}, complete boolean")


def import_statements(files: DataFrame) -> DataFrame:
    """Typed records with ``error``: the first reason against a record, or NULL where its booking is taken.

    A booking is taken from the first usable record that names it, by time of receipt, file and place in the file.
    """
    text = {f: F.nullif(F.trim(f), F.lit("")) for f in FIELDS}
    typed = parse_statements(files).withColumns(text | {
        "booked_at": F.when(text["booked_at"].rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.try_to_timestamp(text["booked_at"], F.lit("yyyy-MM-dd HH:mm:ss"))),
        "amount": F.when(text["amount"].rlike(r"^-?\d+(\.\d*)?$"), F.expr("try_cast(trim(amount) AS double)"))})
    reason = (F.when(~F.col("complete"), "field_count").when(F.col("booking_id").isNull(), "bad_id")
              .when(F.col("booked_at").isNull(), "bad_time").when(F.col("amount").isNull(), "bad_amount"))
    rows = cut_lineage(typed.withColumn("reason", reason))
    place = F.struct("received_at", "file_id", "record_no")
    first = rows.where("reason IS NULL").groupBy("booking_id").agg(F.min(place).alias("first"))
    error = F.coalesce("reason", F.when(place != F.col("first"), "repeated"))
    return rows.join(first, "booking_id", "left").select("file_id", "record_no", *FIELDS, error.alias("error"))


def build_statement_file_import(spark, data_dir: str, path: str | None = None) -> DataFrame:
    """Write accepted bookings and rejected records under ``path``, and list both."""
    path = path or new_work_path(spark, "statement_files")
    rows = cut_lineage(import_statements(Lake(spark, data_dir).statement_files))
    rows.where("error IS NULL").drop("error").write.parquet(f"{path}/accepted")
    rows.where("error IS NOT NULL").write.parquet(f"{path}/rejected")
    accepted, rejected = (spark.read.parquet(f"{path}/{name}") for name in ("accepted", "rejected"))
    return accepted.withColumn("error", F.lit(None).cast("string")).unionByName(rejected).select(*COLUMNS)
