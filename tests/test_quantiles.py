"""Exact percentiles against sorting in memory. All rows are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import quantiles


@pytest.mark.parametrize("share", [0.0, 0.5, 0.95, 1.0])
def test_percentile_equals_sorting(spark, monkeypatch, share):
    monkeypatch.setattr(quantiles, "PARTS", 8)  # so that groups are narrowed several times
    draw = random.Random(7)
    groups = {"skewed": [draw.lognormvariate(0, 6) for _ in range(400)], "ties": [draw.choice([1.0, 1.0, 2.0, 1e9]) for _ in range(301)],
              "same": [5.0] * 50, "one": [-3.0], "gap": [0.0] * 19 + [1e-9, 1e12], "below zero": [draw.uniform(-9, 9) for _ in range(200)]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), (None, 8.0), ("null", None)]
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, v double")
    got = quantiles.aggregate_with_percentile(df, ["k"], "v", share, "p", F.count("v").alias("n"), most_rows=5)
    assert got.columns == ["k", "n", "p"]
    assert {r["k"]: (r["n"], r["p"]) for r in got.collect()} == {
        k: (len(v), pytest.approx(np.quantile(v, share), rel=1e-12)) for k, v in groups.items()}


def test_percentile_of_an_empty_table(spark):
    assert quantiles.aggregate_with_percentile(spark.createDataFrame([], "k int, v int"), ["k"], "v", 0.5, "p").count() == 0
