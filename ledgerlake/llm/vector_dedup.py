"""Near-equal embeddings by cross-polytope hashing with multiprobe buckets.

A vector is turned by random signs and fast Hadamard transforms; its hash is the axis
nearest to it.  Several tables hash it anew, each into its home bucket and the buckets
next in line.  Vectors that meet in a bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored
from ledgerlake.llm.components import connected_components, in_block_pairs, roots
from ledgerlake.session import ship_package

TABLES = 12
PROBES = 2
#: Vectors that a bucket holds on average before another rotation is added to the hash.
PER_BUCKET = 200
ROWS = 1024
#: Rows of small buckets that one task step compares, bucket by bucket.
PER_PACK = 4096


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    step = 1
    while step < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(x), -1)
        step *= 2
    return x / math.sqrt(x.shape[1])


def bucket_codes(vectors: np.ndarray, rotations: int, tables: int = TABLES, probes: int = PROBES, seed: int = 11) -> np.ndarray:
    """Buckets of each vector: [vector, table, probe], the home bucket first.

    A probe replaces the nearest axis of one rotation by a later one.
    """
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.Generator(np.random.PCG64(seed)).choice([-1.0, 1.0], (tables, rotations, 3, width))
    out = np.zeros((len(vectors), tables, 1 + probes * rotations), np.int64)
    for t in range(tables):
        axes = []
        for r in range(rotations):
            x = padded
            for s in signs[t, r]:
                x = hadamard(x * s)
            near = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :1 + probes]
            axes.append(2 * near + (np.take_along_axis(x, near, axis=1) < 0))
        steps = [(2 * width) ** r for r in range(rotations)]
        home = sum(a[:, 0] * s for a, s in zip(axes, steps, strict=True))
        out[:, t, 0] = home
        for k, (r, p) in enumerate((r, p) for r in range(rotations) for p in range(1, probes + 1)):
            out[:, t, 1 + k] = home + (axes[r][:, min(p, axes[r].shape[1] - 1)] - axes[r][:, 0]) * steps[r]
    return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _meet(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bucket where each pair is compared in one table: a home bucket of one that the other probes; else -1."""
    far = np.iinfo(np.int64).max
    a = np.where((left[:, :1] == right).any(axis=1), left[:, 0], far)
    b = np.where((right[:, :1] == left).any(axis=1), right[:, 0], far)
    both = np.minimum(a, b)
    return np.where(both == far, -1, both)


def _compare(threshold: float):
    """Links within the buckets of one pack.  A pair counts where it meets first, in the order of tables."""
    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("bucket")
        copies, own, bucket = (group.column(c).to_numpy() for c in ("copies", "own", "bucket"))
        x = _matrix(group.column("unit"))
        codes = _matrix(group.column("codes")).reshape(len(x), TABLES, -1)
        table, low, high = (group.column(c)[0].as_py() for c in ("table", "low", "high"))
        ends = np.append(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(x))
        near = []
        for start, end in zip([0, *ends], ends):
            if low == high:
                near.append(np.argwhere(x[start:end] @ x[start:end].T >= threshold) + start)
            else:
                left, right = (start + np.flatnonzero(own[start:end] == block) for block in (low, high))
                i, j = np.nonzero(x[left] @ x[right].T >= threshold)
                near.append(np.column_stack([left[i], right[j]]))
        i, j = np.concatenate(near).T
        new = i < j if low == high else np.ones(len(i), bool)
        i, j = i[new], j[new]
        first = _meet(codes[i, table], codes[j, table]) == bucket[i]
        i, j = i[first], j[first]
        for t in range(table):
            new = _meet(codes[i, t], codes[j, t]) < 0
            i, j = i[new], j[new]
        links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        some = np.flatnonzero(links)
        keys = group.column("vector_key")
        return pa.table({"vector_key": keys.take(some), "links": links[some].astype(np.int64), "head": keys.take(roots(len(x), i, j)[some])})

    return compare


def link_vectors(vectors: DataFrame, threshold: float = 0.95, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``, in double precision.

    Equal vectors are compared once.  Null, empty and zero vectors and those with a null or non-finite
    part link with nothing; vectors of different lengths never link.

    Returns per row: vec_id, n_links (other rows linked directly), component_id (smallest id reachable by
    links, its own included) and kept (vec_id = component_id).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    numbers = F.col(embedding).cast("array<double>")
    fine = F.forall("v", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf"))) & F.exists("v", lambda e: e != 0)
    length = F.concat_ws("-", *[F.hex(F.xxhash64(F.lit(seed), F.size("v"), F.col("v"))) for seed in (1, 2)])
    rows = stored(vectors.select(F.col(vec_id).alias("vec_id"), F.transform(numbers, lambda e: e + F.lit(0.0)).alias("v"))
                  .select("vec_id", "v", F.when(fine, length).alias("vector_key")), "vectors")
    classes = rows.where("vector_key IS NOT NULL").groupBy("vector_key").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id"), F.first("v").alias("v"))
    width, count = rows.where("vector_key IS NOT NULL").agg(F.max(F.size("v")), F.count("*")).first()
    axes = 2 << max(1, ((width or 1) - 1).bit_length())
    rotations = max(1, math.ceil(math.log(max(1, count) / PER_BUCKET) / math.log(axes))) if count > PER_BUCKET else 1

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("v")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = part.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                codes = bucket_codes(x, rotations)
                yield pa.RecordBatch.from_pydict({
                    "vector_key": part.column("vector_key"), "copies": part.column("copies"), "size": pa.array([size] * len(x), pa.int32()),
                    "unit": pa.array(list(x), pa.list_(pa.float64())), "codes": pa.array(list(codes.reshape(len(x), -1)), pa.list_(pa.int64()))})

    units = stored(classes.select("vector_key", "copies", "v").mapInArrow(
        hashed, "vector_key string, copies long, size int, unit array<double>, codes array<bigint>"), "vector-buckets")
    per_table = F.size("codes") / TABLES
    places = (units.select("vector_key", "size", F.posexplode("codes").alias("place", "bucket"), per_table.cast("int").alias("per_table"))
              .select("vector_key", "size", F.floor(F.col("place") / F.col("per_table")).cast("int").alias("table"), "bucket").distinct())
    dealt = in_block_pairs(places, ["size", "table", "bucket"], "vector_key", ROWS).join(units.drop("size"), "vector_key")
    packs = max(1, count * (1 + PROBES * rotations) // PER_PACK)
    pack = F.pmod(F.xxhash64("bucket"), F.lit(packs)).alias("pack")
    links = stored(dealt.groupBy("size", "table", pack, "low", "high").applyInArrow(
        _compare(threshold), "vector_key string, links long, head string"), "vector-links")
    groups = connected_components(links, "vector_key", "head").withColumnRenamed("node", "vector_key")
    smallest = classes.join(groups, "vector_key").groupBy("component").agg(F.min("least_id").alias("group_id"))
    found = (classes.drop("v").join(links.groupBy("vector_key").agg(F.sum("links").alias("links")), "vector_key", "left")
             .join(groups.join(smallest, "component"), "vector_key", "left")
             .select("vector_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("group_id", "least_id").alias("class_id")))
    return (rows.join(found, "vector_key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
