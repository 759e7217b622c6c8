"""Byte-level BPE encoding and decoding with one encoding per distinct word.

Documents are gathered into blocks.  Each block's texts are split into words with
positions, and its distinct words go to the task that owns their hash range.  That
task encodes every distinct word once and sends the ids back to the blocks, where
they are put in place of the words.  A word that is a token itself needs no merging:
its id comes from the token table, so it stays out of the shuffle.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import block_key, blocks, pack_strings, unpack_strings
from ledgerlake.session import ship_package

#: Cuts a text into the words that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK = 8_000_000
#: Bytes of text whose distinct words one hash range is to hold.
TEXT_PER_RANGE = 32_000_000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """The token table: bytes and id of each token, from lines of base64 text and number."""
    return {base64.b64decode(token): int(number) for token, number in map(bytes.split, Path(path).read_bytes().splitlines())}


def _split(texts: pa.ChunkedArray) -> Iterator[list[str]]:
    pattern = regex.compile(SPLIT)
    for text in texts:
        yield pattern.findall(text.as_py() or "")


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of each document, as if its whole text were encoded at once without special tokens.

    Null text counts as empty and has no ids.  Repeated ids and rows stay apart.
    """
    spark = docs.sparkSession
    ship_package(spark)
    table = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary, whatever the corpus
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = max(1, size // TEXT_PER_RANGE)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, bytes]]:
        for block in blocks(batches, "text", BLOCK):
            yield block, pack_strings([(t.as_py() or "").encode() for t in block.column("text")])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Distinct words of each block that need merging, by hash range."""
        for block, data in packed(batches):
            distinct = set().union(*_split(block.column("text")))
            parts: list[list[bytes]] = [[] for _ in range(ranges)]
            for word in sorted(w.encode() for w in distinct):
                if word not in table.value:
                    parts[zlib.crc32(word) % ranges].append(word)
            key = block_key(data)
            found = [(k, zstandard.compress(pack_strings(p))) for k, p in enumerate(parts) if p]
            yield pa.RecordBatch.from_pydict({"part": pa.array([k for k, _ in found], pa.int32()),
                                              "block": pa.array([key] * len(found), pa.int64()),
                                              "words": pa.array([w for _, w in found], pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids for the words of all blocks in one hash range, each distinct word encoded once."""
        encoder = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table.value, special_tokens={})
        known: dict[bytes, bytes] = {}
        for batch in batches:
            for row in batch.select(["block", "words"]).to_pylist():
                for word in (listed := unpack_strings(zstandard.decompress(row["words"]))):
                    if word not in known:
                        known[word] = np.array(encoder.encode_ordinary(word.decode()), np.uint32).tobytes()
                ids = zstandard.compress(pack_strings([known[w] for w in listed]))
                yield pa.RecordBatch.from_pydict({"block": pa.array([row["block"]], pa.int64()),
                                                  "words": pa.array([row["words"]], pa.binary()), "ids": pa.array([ids], pa.binary())})

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data in packed(batches):
            yield pa.RecordBatch.from_pydict({"block": pa.array([block_key(data)], pa.int64()),
                                              "doc_ids": pa.array([block.column("doc_id").to_pylist()], pa.list_(block.schema.field("doc_id").type)),
                                              "texts": pa.array([zstandard.compress(data)], pa.binary())})

    def put_back(left: pa.Table, right: pa.Table) -> pa.Table:
        """Texts of a block with the ids of its words in place of the words."""
        ids = {}
        for row in right.select(["words", "ids"]).to_pylist():
            ids.update(zip(unpack_strings(zstandard.decompress(row["words"])),
                           unpack_strings(zstandard.decompress(row["ids"])), strict=True))

        class Words(dict):
            def __missing__(self, word: str) -> bytes:
                data = word.encode()
                number = table.value.get(data)
                self[word] = ids[data] if number is None else number.to_bytes(4, "little")
                return self[word]

        find, of = regex.compile(SPLIT).findall, Words().__getitem__
        doc_ids, encoded = [], []
        for row in left.select(["doc_ids", "texts"]).to_pylist():
            for number, data in zip(row["doc_ids"], unpack_strings(zstandard.decompress(row["texts"])), strict=True):
                doc_ids.append(number)
                encoded.append(np.frombuffer(b"".join(map(of, find(data.decode()))), np.uint32))
        offsets = np.cumsum([0, *map(len, encoded)])
        values = np.concatenate([*encoded, np.empty(0, np.uint32)]).astype(np.int32)
        return pa.table({"doc_id": pa.array(doc_ids, left.schema.field("doc_ids").type.value_type),
                         "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))})

    listed = rows.select("text", "doc_id").mapInArrow(words, "part int, block long, words binary")
    merged = listed.repartition(ranges, "part").mapInArrow(encode, "block long, words binary, ids binary")
    held = rows.select("text", "doc_id").mapInArrow(texts, f"block long, doc_ids array<{id_type}>, texts binary")
    return held.groupBy("block").cogroup(merged.groupBy("block")).applyInArrow(put_back, f"doc_id {id_type}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", out: str = "data") -> DataFrame:
    """``encoded`` with the bytes that each row's ids stand for in column ``out``; null ids give null.

    The token-byte table is joined in memory: it is as large as the vocabulary.  An id outside it is an error.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    size = 1 + max(ranks.values(), default=-1)
    tokens = [b""] * size
    for token, number in ranks.items():
        tokens[number] = token
    table = spark.sparkContext.broadcast((np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, starts = table.value
        for batch in batches:
            lists = batch.column(ids)
            for low in range(0, max(1, len(lists)), 256):  # bounds the bytes that are put together at once
                part = lists.slice(low, 256)
                numbers = part.flatten().to_numpy(zero_copy_only=False)
                if len(numbers) and not 0 <= numbers.min() <= numbers.max() < size:
                    raise ValueError("a token id is not in the vocabulary")
                length = starts[numbers + 1] - starts[numbers]
                ends = np.concatenate([[0], np.cumsum(length)])
                place = np.arange(ends[-1]) + np.repeat(starts[numbers] - ends[:-1], length)
                of_list = ends[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))])]
                joined = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(of_list.astype(np.int32)), pa.py_buffer(data[place])])
                joined = pc.if_else(part.is_valid(), joined, None)
                yield pa.RecordBatch.from_arrays([*batch.slice(low, 256).columns, joined], [*batch.schema.names, out])

    return encoded.mapInArrow(decode, encoded.withColumn(out, F.lit(b"")).schema)
