"""Operator tests on small hand-built frames, including odd rows (NULLs, ties, repeats, borders)."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.columns import decode_yyyymmdd, parse_text_date, surrogate_key
from ledgerlake.operators import matching
from ledgerlake.operators.dedup import asc_wins, latest_version, present
from ledgerlake.operators.lookups import normalise_code_maps, with_latest_rate, with_rate_asof
from ledgerlake.operators.matching import AbsBand, DayBand, RatioBand, band_join, first_in_band, mutual_best, nearest_in_amount, nearest_on_other_days
from ledgerlake.plans.reconcile import names_inside

D = dt.date


def test_latest_version_ties_and_nulls(spark):
    rows = [(1, "2024-01-01 00:00:00", None, "a"), (1, "2024-01-02 00:00:00", Decimal("5.00"), "b"),
            (1, "2024-01-02 00:00:00", Decimal("7.00"), "c"),   # same updated_at: greater amount wins
            (2, "2024-01-01 00:00:00", None, "x"), (2, "2024-01-01 00:00:00", Decimal("1.00"), "y")]
    df = spark.createDataFrame(rows, "id long, ts string, amount decimal(18,2), tag string").withColumn(
        "ts", F.to_timestamp("ts"))
    out = {r["id"]: r["tag"] for r in latest_version(df, "id", ["ts", "amount"]).collect()}
    assert out == {1: "c", 2: "y"}


def test_latest_version_smaller_wins_and_present(spark):
    rows = [(1, 10, 5, None), (1, 10, 3, None), (2, 10, 1, None), (2, 10, 1, 7)]
    df = spark.createDataFrame(rows, "id long, ts long, pid long, org long")
    out = {r["id"]: (r["pid"], r["org"]) for r in latest_version(df, "id", ["ts", present("org"), asc_wins("pid")]).collect()}
    assert out == {1: (3, None), 2: (1, 7)}


def test_code_maps_never_fan_out(spark):
    # case and padding variants of one code; the join on the result keeps one row per input row
    maps = spark.createDataFrame([("payment_method", "Cash", "cash", "high"), ("payment_method", "cash ", "cash", "high"),
                                  ("payment_method", "CASH", "cash", "high"), ("payment_method", "x", None, None)],
                                 "map_name string, source_code string, target_code string, attribute string")
    m = normalise_code_maps(maps)
    assert m.count() == 1
    assert m.first()["code"] == "cash"


def test_rate_asof_before_on_between_after(spark):
    fx = spark.createDataFrame([("USD", 10.0, D(2023, 1, 1)), ("usd", 10.0, D(2023, 1, 1)), ("USD", 20.0, D(2023, 6, 1)),
                                ("USD", None, D(2023, 9, 1))], "currency string, rate_to_vnd double, effective_date date")
    txns = spark.createDataFrame([(1, "USD", D(2022, 12, 31)), (2, "USD", D(2023, 1, 1)), (3, "USD", D(2023, 3, 1)),
                                  (4, "USD", D(2024, 1, 1)), (5, "VND", D(2020, 1, 1)), (6, "JPY", D(2024, 1, 1))],
                                 "id long, ccy string, d date")
    out = {r["id"]: r["fx_rate"] for r in with_rate_asof(txns, fx, "ccy", "d").collect()}
    assert out == {1: None, 2: 10.0, 3: 10.0, 4: 20.0, 5: 1.0, 6: None}
    latest = {r["id"]: r["fx_rate"] for r in with_latest_rate(txns, fx, "ccy").collect()}
    assert latest[1] == 20.0 and latest[5] == 1.0 and latest[6] is None


def test_date_decoding(spark):
    df = spark.createDataFrame([(2.0200126e7, "2020/01/26", "2020-02-11 00:00:00"), (2.0201340e7, "bad", None),
                                (None, None, None)], "n double, t string, c string")
    out = df.select(decode_yyyymmdd("n").alias("a"), parse_text_date("t").alias("b"), parse_text_date("c").alias("c")).collect()
    assert out[0]["a"] == D(2020, 1, 26) and out[0]["b"] == D(2020, 1, 26) and out[0]["c"] == D(2020, 2, 11)
    assert out[1]["a"] is None and out[1]["b"] is None
    assert out[2]["a"] is None


def test_surrogate_key_null_parts(spark):
    df = spark.createDataFrame([(1, None)], "a long, b string")
    key = df.select(surrogate_key("a", "b").alias("k")).first()["k"]
    import hashlib
    assert key == hashlib.md5(b"1-_null_").hexdigest()


def _brute(left, right, lo, hi, tol):
    out = set()
    for (li, ld, la), (ri, rd, ra) in itertools.product(left, right):
        diff = (rd - ld).days
        if lo <= diff <= hi and abs(ra - la) / la <= tol:
            out.add((li, ri))
    return out


def test_band_join_equals_nested_loop(spark):
    rnd = random.Random(7)
    base = D(2024, 1, 1)
    left = [(i, base + dt.timedelta(days=rnd.randint(0, 60)), float(rnd.choice([100, 1000, 1e6, 5e7]) * rnd.uniform(0.8, 1.2)))
            for i in range(300)]
    right = [(j, base + dt.timedelta(days=rnd.randint(-5, 65)), float(rnd.choice([100, 1000, 1e6, 5e7]) * rnd.uniform(0.8, 1.2)))
             for j in range(300)]
    # exact borders: 7 days apart, exactly 10 % off
    left.append((1000, base, 1000.0))
    right.append((1000, base + dt.timedelta(days=7), 1100.0))
    right.append((1001, base - dt.timedelta(days=7), 900.0))
    right.append((1002, base + dt.timedelta(days=8), 1000.0))
    l_df = spark.createDataFrame(left, "lid long, ld date, la double")
    r_df = spark.createDataFrame(right, "rid long, rd date, ra double")
    got = {(r["lid"], r["rid"]) for r in band_join(l_df, r_df, bands=[DayBand("ld", "rd", -7, 7),
                                                                       RatioBand("la", "ra", 0.10)]).collect()}
    assert got == _brute(left, right, -7, 7, 0.10)
    assert (1000, 1000) in got and (1000, 1001) in got and (1000, 1002) not in got


def test_nearest_amounts_hold_the_best_pair_of_every_row(spark):
    rnd = random.Random(3)
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(12)]
    # few amounts, so that many rows tie
    left = [(i, rnd.choice(days), float(rnd.randint(95, 125))) for i in range(200)]
    right = [(i, rnd.choice(days), float(rnd.randint(95, 125))) for i in range(200)]
    pairs = nearest_in_amount(spark.createDataFrame(left, "lid long, ld date, la double"), spark.createDataFrame(right, "rid long, rd date, ra double"),
                              "lid", "rid", 3, RatioBand("la", "ra", 0.05), ("ld", "rd")).collect()
    got = {(r["lid"], r["rid"]) for r in pairs}
    every = _brute(left, right, -3, 3, 0.05)
    assert got < every and len(pairs) <= 400 * 2 * 2 * 7
    l, r = {row[0]: row for row in left}, {row[0]: row for row in right}

    def order(pair):
        (i, ld, la), (j, rd, ra) = l[pair[0]], r[pair[1]]
        return abs((rd - ld).days), abs(ra - la), i, j
    for side in (0, 1):
        for row in {p[side] for p in every}:
            for gap in range(4):
                mine = [p for p in every if p[side] == row and order(p)[0] == gap]
                assert not mine or min(mine, key=order) in got


def test_nearest_amounts_on_other_days(spark):
    rnd = random.Random(4)
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(9)]
    left = [(i, rnd.choice(days), float(rnd.randint(95, 125))) for i in range(150)]
    right = [(i, rnd.choice(days), float(rnd.randint(95, 125))) for i in range(150)]
    l_df, r_df = spark.createDataFrame(left, "lid long, ld date, la double"), spark.createDataFrame(right, "rid long, rd date, ra double")
    every = {p for p in _brute(left, right, -2, 2, 0.05) if left[p[0]][1] != right[p[1]][1]}
    for side, mine in (("left", 0), ("right", 1)):
        got = {tuple(p) for p in nearest_on_other_days(l_df, r_df, "lid", "rid", 2, RatioBand("la", "ra", 0.05), ("ld", "rd"), side).collect()}
        assert got < every
        for row in {p[mine] for p in every}:
            for shift in (-2, -1, 1, 2):
                partners = [p for p in every if p[mine] == row and (right[p[1]][1] - left[p[0]][1]).days == shift]
                assert not partners or min(partners, key=lambda p: (abs(right[p[1]][2] - left[p[0]][2]), p[1 - mine])) in got


def test_searches_carry_columns_and_each_rows_own_days(spark):
    day = D(2024, 1, 10)
    l_df = spark.createDataFrame([(1, day, 100.0, 1, "a"), (2, day, 100.0, 3, "b"), (3, day, 100.0, 0, "c")], "lid long, ld date, la double, reach int, note string")
    r_df = spark.createDataFrame([(7, day + dt.timedelta(days=1), 101.0), (8, day - dt.timedelta(days=3), 99.0)], "rid long, rd date, ra double")
    found = nearest_on_other_days(l_df, r_df, "lid", "rid", "reach", RatioBand("la", "ra", 0.05), ("ld", "rd"), keep=["note", "rd", "ra"])
    assert sorted(tuple(r) for r in found.collect()) == [(1, 7, "a", day + dt.timedelta(days=1), 101.0), (2, 7, "b", day + dt.timedelta(days=1), 101.0),
                                                         (2, 8, "b", day - dt.timedelta(days=3), 99.0)]
    found = nearest_in_amount(l_df, r_df, "lid", "rid", 1, RatioBand("la", "ra", 0.05), ("ld", "rd"), keep=["note", "ra"])
    assert {tuple(r) for r in found.collect()} >= {(1, 7, "a", 101.0)} and found.columns == ["lid", "rid", "note", "ra"]


def test_searches_of_many_rows_sort_few_in_each_task(spark, monkeypatch):
    monkeypatch.setattr(matching, "SORTED_ROWS", 100)
    rows = [(i, D(2024, 1, 1) + dt.timedelta(days=i % 9), float(95 + i * 7 % 31)) for i in range(150)]
    l_df, r_df = spark.createDataFrame(rows, "lid long, ld date, la double"), spark.createDataFrame(rows, "rid long, rd date, ra double")
    args = (l_df, r_df, "lid", "rid", 2, RatioBand("la", "ra", 0.05), ("ld", "rd"))
    for search, size, tasks in ((nearest_in_amount, {"sizes": (150, 150)}, 12), (nearest_on_other_days, {"expected": 750}, 8)):
        pairs = search(*args, keep=["la", "ra"], **size)
        assert pairs.rdd.getNumPartitions() == tasks
        assert sorted(pairs.collect()) == sorted(search(*args, keep=["la", "ra"]).collect())


def test_names_are_found_inside_texts(spark):
    texts = ["customer hieu2693", "hieu26", "lo", "x", "thanh toan lo1", "", None, "hieu2693hieu26"]
    names = ["hieu2693", "hieu26", "hieu2", "lo", "lo1", "customer hieu2693", "n", "", None]
    got = names_inside(spark.createDataFrame([(t,) for t in texts], "t string"), spark.createDataFrame([(n,) for n in names], "n string"), "t", "n")
    pairs = [(r["t"], r["n"]) for r in got.collect()]
    assert sorted(pairs) == sorted((t, n) for t in texts for n in names if t and n and n in t)


def test_first_partners_in_band_equal_nested_loop(spark):
    rnd = random.Random(5)
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(10)]
    # round amounts, so that many pairs lie exactly on the border of the band
    left = [(i, rnd.choice(days), float(rnd.randint(5, 40) * 10)) for i in range(250)]
    right = [(i, rnd.choice(days), float(rnd.randint(5, 40) * 12)) for i in range(250)]
    l_df, r_df = spark.createDataFrame(left, "lid long, ld date, la double"), spark.createDataFrame(right, "rid long, rd date, ra double")
    pairs = _brute(left, right, 0, 3, 0.20)
    l, r = {row[0]: row for row in left}, {row[0]: row for row in right}
    for side, mine, other in (("left", 0, 1), ("right", 1, 0)):
        expected = set()
        for row in {p[mine] for p in pairs}:
            partners = sorted((p for p in pairs if p[mine] == row), key=lambda p: ((r[p[1]][1] - l[p[0]][1]).days, p[other]))
            expected.update(partners[:2])
        got = [tuple(p) for p in first_in_band(l_df, r_df, "lid", "rid", DayBand("ld", "rd", 0, 3), RatioBand("la", "ra", 0.20), side, n=2).collect()]
        assert len(got) == len(expected) and set(got) == expected


def test_one_sided_band_and_absolute_band(spark):
    l_df = spark.createDataFrame([(1, D(2024, 1, 10), 1000.0)], "lid long, ld date, la double")
    r_df = spark.createDataFrame([(1, D(2024, 1, 10), 1999.0), (2, D(2024, 1, 9), 1000.0), (3, D(2024, 1, 17), 1000.0),
                                  (4, D(2024, 1, 18), 1000.0), (5, D(2024, 1, 12), 2000.5)], "rid long, rd date, ra double")
    got = {r["rid"] for r in band_join(l_df, r_df, bands=[DayBand("ld", "rd", 0, 7), AbsBand("la", "ra", 1000.0)]).collect()}
    assert got == {1, 3}


def test_mutual_best_unique_on_both_sides(spark):
    cands = spark.createDataFrame([("b1", 1, 90), ("b1", 2, 80), ("b2", 1, 95), ("b2", 2, 70), ("b3", 3, 10)],
                                  "bank string, pay long, score int")
    best = mutual_best(cands, "bank", "pay", [F.col("score").desc(), "pay"], [F.col("score").desc(), "bank"]).collect()
    pairs = {(r["bank"], r["pay"]) for r in best}
    assert pairs == {("b2", 1), ("b3", 3)}   # b1's best (payment 1) prefers b2
