"""The trie of conversation beginnings: which openings conversations share, and what storing them once would save.

1. Every conversation gets a digest for each of its beginnings, as running sums of 128-bit
   numbers that stand for a turn at its place.  Texts stay out of the shuffle.
2. A count-min sketch of all digests never counts too low, so an estimate of one proves that
   only one conversation begins this way.  All longer beginnings of it are then nodes of their
   own with nothing to share, and are written out where they are.
3. Only the other beginnings are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored
from ledgerlake.session import ship_package

#: Counters in each of the sketch's two rows (as powers of two).  The most bound what is sent to every
#: task to 64 MB; in larger corpora more beginnings pass the screen and are grouped exactly.
LEAST_BITS, MOST_BITS = 16, 25
#: Counters that travel together.
SEGMENT_BITS = 16
#: Conversation ids in one piece of text that is hashed at once.
IDS = 100_000

_NODE = ["depth", "p1", "p2"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the conversation up to each row, and up to the row before.

    Rows come in order, and every conversation starts with a row at place 0 that is no turn.
    """
    depth, sums = 0, np.zeros(2, np.uint64)
    held: pa.RecordBatch | None = None

    def digests(batch: pa.RecordBatch, ends_here: bool) -> pa.RecordBatch:
        nonlocal depth, sums
        first = batch.column("place").to_numpy() == 0
        at = np.arange(len(first))
        start = np.maximum.accumulate(np.where(first, at, -1))  # -1: begun in an earlier batch
        depths = np.where(start >= 0, at - start, at + 1 + depth)
        out = {"conv_id": batch.column("conv_id"), "depth": pa.array(depths, pa.int64())}
        for lane in range(2):
            turn = batch.column(f"h{lane + 1}").to_numpy().view(np.uint64)
            turn = np.where(first, np.uint64(0), _mix(turn + _mix(depths.astype(np.uint64))))
            total = np.cumsum(turn)
            total = np.where(start >= 0, total - total[start], total + sums[lane])
            out[f"p{lane + 1}"], out[f"q{lane + 1}"] = pa.array(total.view(np.int64)), pa.array((total - turn).view(np.int64))
            sums[lane] = total[-1]
        depth = int(depths[-1])
        out["size"] = batch.column("size")
        out["is_end"] = pa.array(np.append(first[1:], ends_here))
        return pa.RecordBatch.from_pydict(out)

    for batch in batches:
        if batch.num_rows:
            if held is not None:
                yield digests(held, batch.column("place")[0].as_py() == 0)
            held = batch
    if held is not None:
        yield digests(held, True)


def _counters(prefixes: DataFrame, bits: int) -> np.ndarray:
    """Two rows of counters, one for each half of the digests, that stop at two."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((2, 1 << bits), np.uint8)
        for batch in batches:
            for row, name in enumerate(("p1", "p2")):
                cells, counts = np.unique(batch.column(name).to_numpy().view(np.uint64) >> np.uint64(64 - bits), return_counts=True)
                table[row, cells] = np.minimum(2, table[row, cells] + np.minimum(counts, 2))
        for number, segment in enumerate(table.reshape(-1, 1 << SEGMENT_BITS)):
            if segment.any():
                yield pa.RecordBatch.from_pydict({"segment": pa.array([number], pa.int32()), "counts": pa.array([zstandard.compress(segment.tobytes(), 1)], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                more = np.frombuffer(zstandard.decompress(row["counts"]), np.uint8)
                held[row["segment"]] = np.minimum(2, held.get(row["segment"], np.uint8(0)) + more)
        yield pa.RecordBatch.from_pydict({"segment": pa.array(list(held), pa.int32()),
                                          "counts": pa.array([zstandard.compress(s.tobytes(), 1) for s in held.values()], pa.binary())})

    schema = "segment int, counts binary"
    table = np.zeros((2 << bits >> SEGMENT_BITS, 1 << SEGMENT_BITS), np.uint8)
    parts = prefixes.where("depth > 0").select("p1", "p2").mapInArrow(partial, schema)
    for row in parts.repartition("segment").mapInArrow(merge, schema).toLocalIterator():  # as large as the sketch
        table[row["segment"]] = np.frombuffer(zstandard.decompress(bytes(row["counts"])), np.uint8)
    return table.reshape(2, 1 << bits)


def _ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node, joined by commas.

    Tasks write the ids of their range as text; one then hashes the pieces of a node in order.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = np.stack([batch.column(c).to_numpy() for c in _NODE])
            cuts = np.flatnonzero(np.concatenate([[True], (node[:, 1:] != node[:, :-1]).any(axis=0)]))
            ids = batch.column("conv_id").to_pylist()
            pieces = [(a, to) for low, high in zip(cuts, [*cuts[1:], len(ids)], strict=True) for a in range(low, high, IDS) for to in [min(high, a + IDS)]]
            firsts = [a for a, _ in pieces]
            yield pa.RecordBatch.from_pydict({**{c: batch.column(c).take(pa.array(firsts, pa.int64())) for c in _NODE}, "first": pa.array([ids[a] for a in firsts], pa.int64()),
                                              "ids": pa.array([",".join("null" if i is None else str(i) for i in ids[a:b]) for a, b in pieces], pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                key = tuple(row[c] for c in _NODE)
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(row["ids"].encode())
            yield _rows(done)
        if node is not None:
            yield _rows([(*node, state.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [*_NODE, "ends_sha256"])

    pieces = (ends.select(*_NODE, "conv_id").repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id")
              .mapInArrow(write, "depth long, p1 long, p2 long, first long, ids string"))
    return pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(digest, "depth long, p1 long, p2 long, ends_sha256 string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning (of depth 0, 1, 2 … turns) of the conversations in ``turns``.

    ``conversations`` may list further ids, of conversations without a turn.  Turns are ordered by ``turn`` (null
    first), equal ones by a digest of role and text.  Null role or text counts as empty.  Rows without a conversation
    id form one conversation of their own, whose id stays null.  An empty table gives no rows.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (bytes of
    repeated turns in the subtree) and ends_sha256 (digest of the ids of conversations that end here).
    """
    spark = turns.sparkSession
    ship_package(spark)
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.lit(1).alias("place"), F.col(turn).alias("turn"), F.xxhash64(*said).alias("h1"),
                        F.xxhash64(F.lit(1), *said).alias("h2"), F.octet_length(said[1]).cast("long").alias("size"))
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(conv_id).cast("long")))
    starts = ids.distinct().select("conv_id", F.lit(0).alias("place"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"),
                                   *[F.lit(0).cast("long").alias(c) for c in ("h1", "h2", "size")])
    ordered = rows.union(starts).repartition("conv_id").sortWithinPartitions("conv_id", "place", "turn", "h1", "h2")
    prefixes = stored(ordered.mapInArrow(_begin, "conv_id long, depth long, p1 long, q1 long, p2 long, q2 long, size long, is_end boolean"), "conversation-prefixes")

    bits = min(MOST_BITS, max(LEAST_BITS, (4 * prefixes.count()).bit_length()))
    sketch = spark.sparkContext.broadcast(_counters(prefixes, bits))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whether only one conversation begins like this row, and like the row before it."""
        for batch in batches:
            deep = batch.column("depth").to_numpy()
            for name, lanes, least in (("alone", ("p1", "p2"), 1), ("tail", ("q1", "q2"), 2)):
                cells = [batch.column(c).to_numpy().view(np.uint64) >> np.uint64(64 - bits) for c in lanes]
                estimate = np.minimum(sketch.value[0][cells[0]], sketch.value[1][cells[1]])
                batch = batch.append_column(name, pa.array((estimate == 1) & (deep >= least)))
            yield batch

    screened = prefixes.mapInArrow(screen, prefixes.withColumn("alone", F.lit(True)).withColumn("tail", F.lit(True)).schema)
    none = F.sha2(F.lit(""), 256)
    tails = screened.where("tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"), F.when(F.col("is_end"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("is_end"), F.sha2(F.coalesce(F.col("conv_id").cast("string"), F.lit("null")), 256)).otherwise(none).alias("ends_sha256"))

    shared = stored(screened.where("NOT tail").drop("tail"), "shared-prefixes")
    nodes = stored(shared.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.max("q1").alias("q1"),
                                              F.max("q2").alias("q2"), F.count_if(F.expr("alone AND NOT is_end")).alias("tails")), "prefix-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("q1").alias("p1"), F.col("q2").alias("p2")).agg(F.count("*").alias("below"))
    nodes = stored(nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("below", F.lit(0)) + F.col("tails")).drop("below", "tails"), "prefix-nodes")

    # every node is counted once, by its smallest member, and added up along that conversation's beginnings
    own = nodes.select(F.col("conv_id").alias("of"), F.col("depth").alias("at"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), (F.col("n_children") == 0).alias("childless"))
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    leaf = F.max(F.expr("alone OR (is_end AND coalesce(childless, false))")).over(Window.partitionBy("conv_id"))
    sums = (shared.join(own, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("depth") == F.col("at")), "left")
            .select(*_NODE, F.sum(F.coalesce("saved", F.lit(0))).over(deeper).alias("saved"), leaf.cast("long").alias("leaf"))
            .groupBy(*_NODE).agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("p1").alias("q1"), F.col("p2").alias("q2"), F.col("conv_id").alias("above"), F.lit(True).alias("found"))
    exact = (nodes.join(sums, _NODE).join(parents, ["depth", "q1", "q2"], "left").join(_ends(shared.where("is_end")), _NODE, "left")
             .select("conv_id", "depth", F.when(F.col("found"), F.col("above")).when(F.col("depth") > 0, F.col("conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
                     "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")))
    return exact.unionByName(tails)
