"""Linked groups: connected components, and comparing the members of large groups in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import stored


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for each node with an edge to another.

    Each round hangs all larger neighbours of a node on its smallest one, then all smaller
    ones, until only stars around the smallest nodes are left.  Neighbours are reduced to
    their minimum before they meet, so no node's neighbours are gathered.  Every round is
    stored in the shared work folder.
    """
    pairs = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a <> b").distinct()
    stars, before = stored(pairs, "components"), None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        stars = stored(smallest.select("a", F.col("m").alias("b")).union(smaller).distinct(), "components")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())


def in_block_pairs(members: DataFrame, group: list[str], key: str, block_size: int) -> DataFrame:
    """Deal the members of every group to pairs of blocks, so that any two of them meet in one pair.

    A group within ``block_size`` is one block; a larger one is split by a hash of ``key``.
    Adds ``low``, ``high`` and ``own`` (the member's block); groups of one member go.
    """
    sizes = (members.groupBy(*group).agg(F.count("*").alias("n_members")).where("n_members > 1")
             .withColumn("n_blocks", F.ceil(F.col("n_members") / block_size)).drop("n_members"))
    own = F.pmod(F.xxhash64(key), F.col("n_blocks")).cast("int")
    return (members.join(sizes, group).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("n_blocks") - 1).cast("int"))))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other", "n_blocks"))


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index linked to each of n indexes by the pairs (left, right)."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
