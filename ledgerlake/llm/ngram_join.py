"""Similarity join of documents on the Jaccard index of their word n-grams.

1. Two documents above the threshold share most of their n-grams, so most n-grams of
   each occur in another text too.  Counting repeated n-grams over the whole corpus
   leaves the few documents for which that holds.
2. Among these, two similar documents share one of their rarest n-grams, since the
   part that may differ is bounded by their sizes.  This links them into clusters.
3. In a cluster, the product of the document by n-gram incidence matrix with itself
   gives all overlaps.  It is computed in blocks of documents and of n-grams, and pairs
   below the bound that follows from their sizes are discarded.

Documents with equal sets are one class throughout.  No step samples or caps anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import block_key, blocks, stored
from ledgerlake.llm.components import connected_components, in_block_pairs, roots
from ledgerlake.session import ship_package

BLOCK = 4_000_000
#: Bytes of text whose n-grams one hash range is to hold.
TEXT_PER_RANGE = 32_000_000
#: Classes in one block of the matrix product, and n-grams in one block of its inner dimension.
ROWS, COLUMNS = 1024, 4096
#: Up to this many ids are sent to all tasks instead of shuffling the texts to them.
FEW_IDS = 2_000_000
SEVERAL = np.uint16(65_535)

_RANDOM = np.random.Generator(np.random.PCG64(7))
_BYTE = _RANDOM.integers(1, 2 ** 64 - 1, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_PLACE = _RANDOM.integers(1, 2 ** 64 - 1, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the n-word shingles of each text; a shorter text is one shingle, a blank one none."""
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
    word = ~_SPACE[data]
    starts, ends = np.flatnonzero(word[1:] & ~word[:-1]) + 1, np.flatnonzero(word[:-1] & ~word[1:]) + 1
    ends = np.append(ends, len(data))[:len(starts)]
    power = np.full(len(data), _BASE, np.uint64)
    power[0] = 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * np.cumprod(power))])
    back = np.full(len(data), _INVERSE, np.uint64)
    back[0] = 1
    words = _mix((total[ends] - total[starts]) * np.cumprod(back)[starts])
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        grams += words[k:k + len(grams)] * _PLACE[k]
    grams = _mix(grams)
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(e) + 1 for e in encoded)]))
    out = []
    for low, high in zip(bounds, bounds[1:]):
        if high - low >= n:
            out.append(np.unique(grams[low:high - n + 1]))
        else:
            whole = (words[low:high] * _PLACE[:high - low]).sum(dtype=np.uint64, keepdims=True) + np.uint64(high - low)
            out.append(_mix(whole) if high > low else np.empty(0, np.uint64))
    return out


def set_key(grams: np.ndarray) -> int:
    """The same number for equal sets."""
    return int(_mix(_mix(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams)))[0].astype(np.int64))


def _signatures(rows: DataFrame, n: int) -> DataFrame:
    """doc_id, row_key, n_shingles and set_key of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, "text", BLOCK):
            sets = shingle_sets(table.column("text").to_pylist(), n)
            yield from pa.table({"doc_id": table.column("doc_id"), "row_key": table.column("row_key"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                                 "set_key": pa.array([set_key(s) for s in sets], pa.int64())}).combine_chunks().to_batches()

    return rows.mapInArrow(sign, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, row_key long, n_shingles long, set_key long")


def _repeated(rows: DataFrame, n: int) -> DataFrame:
    """set_key and the number of its n-grams that other sets have too (hash collisions can only add to it).

    A block sends each n-gram once to the task of its hash range: 4 bytes of hash and 2 for the
    document, or a mark where several documents of the block have it.  With them go the keys of these
    documents alone, so what a task reads is bounded by its n-grams, however many documents there are.
    """
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = max(1, size // TEXT_PER_RANGE)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, "text", BLOCK):
            sets = {set_key(s): s for s in shingle_sets(table.column("text").to_pylist(), n) if len(s)}
            if not sets:
                continue
            keys = np.array(list(sets), np.int64)
            owner = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(s) for s in sets.values()])
            grams = np.concatenate(list(sets.values()))
            order = np.argsort(grams)
            grams, owner = grams[order], owner[order]
            first = np.concatenate([[True], grams[1:] != grams[:-1]])
            shared = np.diff(np.append(np.flatnonzero(first), len(grams))) > 1
            here = np.bincount(owner[np.repeat(shared, np.diff(np.append(np.flatnonzero(first), len(grams))))], minlength=len(keys))
            grams, owner = grams[first], np.where(shared, SEVERAL, owner[first])
            part = (grams >> np.uint64(32)) % np.uint64(ranges)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(ranges + 1))
            low = (grams & np.uint64(0xFFFFFFFF)).astype(np.uint32)[order]
            owner, block = owner[order], block_key(keys.tobytes())
            several = np.flatnonzero(here)
            for k in range(ranges):
                a, b = cuts[k], cuts[k + 1]
                if a == b and (k or not len(several)):
                    continue
                used, place = np.unique(owner[a:b], return_inverse=True)
                place = np.where(owner[a:b] == SEVERAL, SEVERAL, place).astype(np.uint16)
                own = several if k == 0 else several[:0]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([k], pa.int32()), "block": pa.array([block], pa.int64()), "keys": pa.array([keys[used[used != SEVERAL]].tobytes()], pa.binary()),
                    "grams": pa.array([low[a:b].tobytes()], pa.binary()), "owners": pa.array([place.tobytes()], pa.binary()),
                    "here_keys": pa.array([keys[own].tobytes()], pa.binary()), "here": pa.array([here[own].astype(np.int64).tobytes()], pa.binary())})

    def count(group: pa.Table) -> pa.Table:
        parts = group.to_pylist()
        keys = [np.frombuffer(p["keys"], np.int64) for p in parts]
        starts = np.cumsum([0, *map(len, keys)])
        owners = [np.frombuffer(p["owners"], np.uint16) for p in parts]
        owner = np.concatenate([np.where(o == SEVERAL, -1, o + np.int64(s)) for o, s in zip(owners, starts, strict=False)])
        grams = np.concatenate([np.frombuffer(p["grams"], np.uint32) for p in parts])
        every = np.concatenate(keys)
        held = np.append(np.unique(every, return_inverse=True)[1], -1)[owner]
        counts = np.zeros(len(every), np.int64)
        if len(grams):
            order = np.argsort(grams, kind="stable")
            grams, held, owner = grams[order], held[order], owner[order]
            runs = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
            shared = np.minimum.reduceat(held, runs) != np.maximum.reduceat(held, runs)
            found = owner[np.repeat(shared, np.diff(np.append(runs, len(grams))))]
            counts += np.bincount(found[found >= 0], minlength=len(every))
        out: dict[str, list] = {"block": [], "keys": [], "counts": []}
        for p, s, k in zip(parts, starts, keys, strict=False):
            here = counts[s:s + len(k)]
            out["block"].append(p["block"])
            out["keys"].append(k[here > 0].tobytes() + p["here_keys"])
            out["counts"].append(here[here > 0].tobytes() + p["here"])
        return pa.table(out)

    def add(group: pa.Table) -> pa.Table:
        """Sum of a block's counts over all hash ranges."""
        keys, counts = (np.frombuffer(b"".join(x.as_py() for x in group.column(c)), np.int64) for c in ("keys", "counts"))
        keys, place = np.unique(keys, return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, counts)
        return pa.table({"set_key": keys, "repeated": total})

    dealt = rows.mapInArrow(deal, "part int, block long, keys binary, grams binary, owners binary, here_keys binary, here binary")
    counts = dealt.groupBy("part").applyInArrow(count, "block long, keys binary, counts binary")
    sums = counts.groupBy("block").applyInArrow(add, "set_key long, repeated long")
    return sums.groupBy("set_key").agg(F.max("repeated").alias("repeated"))


def _product(percent: int):
    """Links within a pair of blocks: each class with the smallest class linked to it here."""
    def multiply(group: pa.Table) -> pa.Table:
        keys, own = group.column("set_key").to_numpy(), group.column("own").to_numpy()
        sets = [np.asarray(g.values) for g in group.column("grams")]
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        size = np.array([len(s) for s in sets])
        grams, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        column = np.where(uses > 1, np.cumsum(uses > 1) - 1, -1)[place]
        row = np.repeat(np.arange(len(sets)), size)[column >= 0]
        column = column[column >= 0]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        overlap = np.zeros((len(left), len(right)), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
            a, b = np.searchsorted(column, (at, at + COLUMNS))
            incidence = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - at)), np.float32)
            incidence[row[a:b], column[a:b] - at] = 1
            overlap += incidence[left] @ incidence[right].T
        union = size[left][:, None] + size[right][None, :] - overlap
        i, j = np.nonzero(100 * overlap.astype(np.float64) >= percent * union.astype(np.float64))
        i, j = left[i], right[j]
        order = np.argsort(keys)
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.arange(len(keys))
        root = roots(len(keys), rank[i[i != j]], rank[j[i != j]])
        some = root != np.arange(len(keys))
        return pa.table({"a": keys[order][some], "b": keys[order][root[some]]})

    return multiply


def _row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text).cast("string"))


def _grouped(docs: DataFrame, percent: int, n: int, doc_id: str, text: str) -> DataFrame:
    """doc_id, row_key, n_shingles and group_key of every row; null where it has no n-gram."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(doc_id).alias("doc_id"), _row_key(doc_id, text).alias("row_key"))
    signatures = stored(_signatures(rows, n), "shingle-sets")
    classes = signatures.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    likely = stored(classes.join(_repeated(rows, n), "set_key").where(F.col("repeated") * 100 >= F.col("n_shingles") * percent)
                    .select("set_key", F.col("doc_id").alias("of_id")), "shingle-candidates")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches, "text", BLOCK):
            sets = {set_key(s): s for s in shingle_sets(table.column("text").to_pylist(), n) if len(s)}
            yield pa.RecordBatch.from_pydict({"set_key": pa.array(list(sets), pa.int64()),
                                              "grams": pa.array([s.astype(np.int64) for s in sets.values()], pa.list_(pa.int64()))})

    ids = likely.select("of_id").distinct()
    ids = F.broadcast(ids) if likely.count() <= FEW_IDS else ids
    sets = rows.join(ids, F.col("doc_id").eqNullSafe(F.col("of_id")), "left_semi").mapInArrow(gather, "set_key long, grams array<bigint>")
    sets = stored(sets.join(likely.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"]), "shingle-candidates")

    grams = sets.select("set_key", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    uses = grams.groupBy("gram").agg(F.count("*").alias("uses")).where("uses > 1")
    rarest = F.row_number().over(Window.partitionBy("set_key").orderBy("uses", "gram"))
    # n-grams that no other candidate has come first in this order, so they take up places without being joined
    single = F.col("size") - F.count("*").over(Window.partitionBy("set_key"))
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    keys = stored(grams.join(uses, "gram").withColumn("place", rarest + single).where(F.col("place") <= prefix)
                  .select("set_key", "gram"), "shingle-prefixes")
    heads = keys.groupBy("gram").agg(F.min("set_key").alias("head"))
    clusters = connected_components(keys.join(heads, "gram").select("set_key", "head"), "set_key", "head")

    members = sets.join(clusters.withColumnRenamed("node", "set_key"), "set_key")
    dealt = in_block_pairs(members, ["component"], "set_key", ROWS)
    links = dealt.groupBy("component", "low", "high").applyInArrow(_product(percent), "a long, b long")
    groups = connected_components(links, "a", "b").select(F.col("node").alias("set_key"), "component")
    return signatures.join(groups, "set_key", "left").select(
        "doc_id", "row_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("group_key"))


def join_similar(docs: DataFrame, percent: int = 85, n: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents linked by ``100 * common n-grams >= percent * all n-grams`` of the two.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer than n words is one
    n-gram; a null or blank text has none and links with nothing.

    Returns per row: doc_id, n_shingles and component_id, the smallest id reachable by links (its own
    included).  Rows that repeat an id are rows of their own; null ids never name a group that has others.
    """
    rows = _grouped(docs, percent, n, doc_id, text)
    smallest = rows.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min("doc_id").alias("group_id"))
    return rows.join(smallest, "group_key", "left").select("doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, percent: int = 80, n: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each linked group the row with the smallest id stays.

    Rows without an n-gram stay, but of rows that repeat both id and text one does.
    """
    rows = _grouped(docs, percent, n, doc_id, text)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("__kept")
    kept = (rows.where("group_key IS NOT NULL").groupBy("group_key").agg(first).select("__kept")
            .union(rows.where("group_key IS NULL").select("row_key")))
    keyed = docs.withColumn("__row_key", _row_key(doc_id, text))
    return keyed.join(kept, F.col("__row_key") == F.col("__kept"), "left_semi").dropDuplicates(["__row_key"]).drop("__row_key")
