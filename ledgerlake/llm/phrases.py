"""Phrases whose words stand together more often than apart, by counts over the whole corpus.

1. Texts are packed into blocks.  Prefix sums of a polynomial over the bytes give the
   fingerprint of every word, and a polynomial over those the fingerprint of every phrase.
2. The shuffle adds up the fingerprints of all blocks, shortened to cells that grow in
   number with the corpus.  Each block learns which of its own cells hold enough
   occurrences; a cell that several phrases share can only hold more.
3. A block groups the occurrences in these cells by their full fingerprint, compares each
   occurrence with the words that its group's pointer leads to, and writes out only these
   phrases.  Their counts are then added up by text, so no fingerprint decides a result.
"""

from __future__ import annotations

import functools
import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import block_key, blocks, pack_strings, stored, unpack_strings
from ledgerlake.session import ship_package

#: Bytes of text in one block, in the part of it that is held as fingerprints, and in a polynomial summed up at once.
BLOCK, PART, CHUNK = 12_000_000, 4_000_000, 1_000_000
#: Cells in one range (as a power of two); one task counts one range at a time.
RANGE_BITS = 23
#: Ranges whose phrases are added up by text together.
RANGES = 2
UNKNOWN = "und"

_WORD, _SPACE, _BREAK = 0, 1, 2
_KIND = bytes(_BREAK if chr(b) in ".,;:!?\n\x0b\x0c\r" else _SPACE if chr(b) in " \t" else _WORD for b in range(256))
_BYTE = np.random.Generator(np.random.PCG64(11)).integers(1, 2 ** 64 - 1, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    both = np.ones((2, n), np.uint64)
    both[0, 1:], both[1, 1:] = _BASE, pow(_BASE, -1, 2 ** 64)
    return np.cumprod(both[0]), np.cumprod(both[1])


def word_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each word ``data[start:end]``, the same wherever the word stands."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + CHUNK, "right")))
        part = data[low:ends[to - 1]]
        power, inverse = _powers(max(CHUNK, len(part)))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE[part] * power[:len(part)], out=sums[1:])
        first = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[first]) * inverse[first]
        at = to
    return _mix(out)


class Part:
    """Words of some texts of a block with the fingerprints of all phrases of up to ``longest`` words."""

    def __init__(self, texts: list[bytes], langs: list[str], longest: int):
        joined = b"\n".join([b"", *texts, b""]).lower()  # bytes.lower() changes A-Z alone
        self.data, kind = np.frombuffer(joined, np.uint8), np.frombuffer(joined.translate(_KIND), np.uint8)
        word = kind == _WORD
        edges = np.flatnonzero(word[1:] != word[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.is_word = word
        piece = np.searchsorted(np.flatnonzero(kind == _BREAK), self.starts).astype(np.int32)
        self.langs = sorted(set(langs))
        number = np.array([self.langs.index(x) for x in langs], np.int64)
        text_ends = np.cumsum([1, *(len(t) + 1 for t in texts)])[1:]
        self.lang = number[np.searchsorted(text_ends, self.starts, "right")] if len(texts) else np.empty(0, np.int64)
        salts = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs]
        salt = np.array(salts, np.uint64)[self.lang]
        words = word_fingerprints(self.data, self.starts, self.ends)
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []  # of each length: fingerprints, and where the phrases start
        total = words
        for n in range(1, longest + 1):
            if n > 1:
                total = total[:-1] * _WORD_BASE + words[n - 1:]
            inside = np.flatnonzero(piece[:len(total)] == piece[n - 1:]).astype(np.int32) if n <= len(words) else np.empty(0, np.int32)
            self.grams.append((_mix(total[inside] + salt[inside] + np.uint64(n)), inside))
            if not len(inside):
                break

    def vocabulary(self) -> tuple[np.ndarray, pa.StringArray]:
        """Distinct words, and the number of each word of the block among them."""
        ends = np.cumsum([0, *(self.ends - self.starts)], dtype=np.int32)
        letters = self.data[self.is_word]
        words = pa.StringArray.from_buffers(len(self.starts), pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
        return words.indices.to_numpy(zero_copy_only=False), words.dictionary


def _pack(cells: np.ndarray) -> bytes:
    """Ascending numbers as their compressed differences."""
    return zstandard.compress(np.diff(cells, prepend=cells.dtype.type(0)).astype(np.uint32), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.uint32), dtype=np.int64)


FOUND = pa.schema([("lang", pa.string()), ("n_words", pa.int32()), ("phrase", pa.string()), ("f", pa.int64()), ("key", pa.uint64())])


def _phrases_of(block: Part, frequent: np.ndarray, bits: int) -> pa.Table:
    """lang, n_words, phrase, f and fingerprint of the phrases in these cells, as often as they stand in this part."""
    numbers, distinct = block.vocabulary()
    screen = np.zeros(1 << 22, bool)
    low = np.uint64((1 << 22) - 1)
    screen[frequent & low] = True
    out = []
    for n, (keys, places) in enumerate(block.grams, 1):
        cells = keys >> np.uint64(64 - bits)
        some = np.flatnonzero(screen[cells & low])
        cells = cells[some]
        at = np.searchsorted(frequent, cells)
        some = some[frequent[np.minimum(at, len(frequent) - 1)] == cells] if len(frequent) else some[:0]
        keys, places = keys[some], places[some]
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.append(heads, len(keys)))
        pointer = np.repeat(places[heads], sizes)
        other = block.lang[places] != block.lang[pointer]
        for k in range(n):
            other |= numbers[places + k] != numbers[pointer + k]
        counts = sizes - np.add.reduceat(other.astype(np.int64), heads) if len(heads) else sizes
        found = [(places[heads], counts, keys[heads])]
        if other.any():  # other phrases with the same fingerprint
            split = Counter((block.lang[p], *numbers[p:p + n]) for p in places[other])
            first = {(block.lang[places[k]], *numbers[places[k]:places[k] + n]): k for k in np.flatnonzero(other)}
            at = np.array([first[x] for x in split])
            found.append((places[at], np.array(list(split.values())), keys[at]))
        for where, f, key in found:
            words = [distinct.take(pa.array(numbers[where + k])) for k in range(n)]
            text = pc.binary_join_element_wise(*words, " ") if n > 1 else words[0]
            langs = pa.array(block.langs, pa.string()).take(pa.array(block.lang[where]))
            out.append(pa.Table.from_arrays([langs, pa.array(np.full(len(where), n, np.int32)), text, pa.array(f, pa.int64()), pa.array(key)], schema=FOUND))
    words = np.bincount(block.lang, minlength=len(block.langs))
    every = len(words)
    out.append(pa.Table.from_arrays([pa.array(block.langs, pa.string()), pa.array([0] * every, pa.int32()), pa.array([""] * every, pa.string()),
                                     pa.array(words, pa.int64()), pa.array([0] * every, pa.uint64())], schema=FOUND))
    return pa.concat_tables(out)


def _sealed(table: pa.Table) -> bytes:
    """A table as compressed bytes; phrases in order take up less."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table.sort_by("phrase").combine_chunks())
    return sink.getvalue().to_pybytes()


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``n_words``, ``phrase`` and ``f`` of every phrase that occurs ``least`` times or more in its language.

    Texts are cut at ``. , ; : ! ?`` and line ends, and between these at spaces and tabs; A-Z count as a-z.
    A phrase does not cross a cut.  Overlapping occurrences all count.  ``n_words`` 0 with an empty phrase is
    the number of all words of the language.  A null text counts as empty, a null language as ``und``.
    Repeated rows count as often as they stand there.  An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK):
            data = pack_strings(block.column("text").cast(pa.binary()).to_pylist())
            langs = pack_strings(block.column("lang").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_pydict({"block": pa.array([block_key(data + langs)], pa.int64()), "size": pa.array([len(data)], pa.int64()),
                                              "texts": pa.array([zstandard.compress(data, 6)], pa.binary()), "langs": pa.array([zstandard.compress(langs)], pa.binary())})

    def parts_of(texts: bytes, langs: bytes) -> Iterator[Part]:
        said, spoken = unpack_strings(zstandard.decompress(texts)), [x.decode() for x in unpack_strings(zstandard.decompress(langs))]
        number = np.cumsum([len(t) for t in said]) // PART
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1), len(said)]
        for low, high in zip(cuts, cuts[1:]):
            yield Part(said[low:high], spoken[low:high], longest)

    packed = stored(rows.mapInArrow(pack, "block long, size long, texts binary, langs binary"), "phrase-blocks")
    size = packed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    bits = max(RANGE_BITS, int(size).bit_length() - 2)  # a cell for every two to four bytes of text, or about two phrases
    ranges = 1 << (bits - RANGE_BITS)
    groups = max(1, ranges // RANGES)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cells of all phrases of a block, by range, repeated as often as the phrase."""
        for batch in batches:
            for k in range(batch.num_rows):
                kind = np.uint32 if bits <= 32 else np.uint64
                cells = np.concatenate([(keys >> np.uint64(64 - bits)).astype(kind) for part in parts_of(batch.column("texts")[k].as_py(), batch.column("langs")[k].as_py())
                                        for keys, _ in part.grams])
                cells.sort()
                cuts = np.searchsorted(cells, (np.arange(ranges + 1, dtype=np.uint64) << np.uint64(RANGE_BITS)).astype(cells.dtype)[:-1])
                held = [(r, part - part.dtype.type(r << RANGE_BITS)) for r, part in enumerate(np.split(cells, cuts[1:])) if len(part)]
                yield pa.RecordBatch.from_pydict({"range": pa.array([r for r, _ in held], pa.int32()), "block": pa.array([batch.column("block")[k].as_py()] * len(held), pa.int64()),
                                                  "cells": pa.array([_pack(part) for _, part in held], pa.binary())})

    def count(group: pa.Table) -> pa.Table:
        """Of the cells that each block has in this range, those with enough occurrences in all blocks."""
        total = np.zeros(1 << RANGE_BITS, np.int64)
        number, parts = group.column("range")[0].as_py(), group.column("cells")
        for part in parts:
            cells = _unpack(part.as_py())
            heads = np.flatnonzero(np.diff(cells, prepend=-1))
            total[cells[heads]] += np.diff(np.append(heads, len(cells)))
        enough = total >= least
        frequent = []
        for part in parts:
            cells = _unpack(part.as_py())
            frequent.append(_pack(cells[enough[cells] & (np.diff(cells, prepend=-1) > 0)]))
        return pa.table({"block": group.column("block"), "range": pa.array([number] * len(frequent), pa.int32()), "cells": pa.array(frequent, pa.binary())})

    def write_out(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = sorted({(r["range"], r["cells"]) for r in right.to_pylist()})
        frequent = np.concatenate([np.empty(0, np.int64), *(_unpack(cells) + (number << RANGE_BITS) for number, cells in parts)]).astype(np.uint64)
        found = pa.concat_tables([FOUND.empty_table(), *(_phrases_of(part, frequent, bits) for row in left.select(["texts", "langs"]).to_pylist() for part in parts_of(**row))])
        found = found.group_by(["lang", "n_words", "phrase", "key"]).aggregate([("f", "sum")]).rename_columns({"f_sum": "f"})
        group = found.column("key").to_numpy() % np.uint64(groups)
        parts = [(k, found.filter(pa.array(group == k)).drop(["key"])) for k in range(groups)]
        return pa.table({"group": pa.array([k for k, _ in parts], pa.int32()), "phrases": pa.array([_sealed(t) for _, t in parts], pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        """Counts of all blocks by text."""
        total = pa.concat_tables([pa.ipc.open_stream(t.as_py()).read_all() for t in group.column("phrases")])
        total = total.group_by(["lang", "n_words", "phrase"]).aggregate([("f", "sum")]).rename_columns({"f_sum": "f"})
        return total.filter((pc.field("f") >= least) | (pc.field("n_words") == 0)).select(["lang", "n_words", "phrase", "f"])

    dealt = packed.select("block", "texts", "langs").mapInArrow(deal, "range int, block long, cells binary")
    frequent = dealt.groupBy("range").applyInArrow(count, "block long, range int, cells binary")
    found = packed.select("block", "texts", "langs").groupBy("block").cogroup(frequent.groupBy("block")).applyInArrow(write_out, "group int, phrases binary")
    return found.groupBy("group").applyInArrow(add, "lang string, n_words int, phrase string, f long")


def collocations(docs: DataFrame, per_lang: int = 2000, least: int = 30, longest: int = 4, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``per_lang`` phrases of each language whose words stand together most reliably.

    A phrase of two words or more is cut in two at every place.  With ``a`` the count of the phrase and ``l`` and
    ``r`` those of the two parts, a cut scores ``floor(2000000 * a / (l + r))``; the lowest score counts, on a tie
    the earliest cut.  Phrases that stand inside one longer phrase in 80 percent of their occurrences or more go.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score, ranked by score, a and phrase.
    Null texts count as empty and null languages as ``und``; an empty table gives no rows.
    """
    counts = stored(count_phrases(docs, longest, least, text, lang), "phrase-counts")
    parts = counts.where("n_words > 0").select("lang", "phrase", "f")
    candidates = counts.where("n_words > 1").withColumnRenamed("f", "a")
    cut = (candidates.withColumn("k", F.explode(F.expr("sequence(1, n_words - 1)")))
           .withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substring_index(phrase, ' ', k - n_words)"))
           .join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
           .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"]))
    score = F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + CAST(r AS DECIMAL(20, 0)))")
    lowest = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("""flatten(transform(sequence(2, n_words - 1), size ->
        transform(sequence(1, n_words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    longer = (candidates.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where("longer IS NULL OR longer * 5 < a * 4")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    words = counts.where("n_words = 0").select("lang", F.col("f").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= per_lang).join(words, "lang")
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
