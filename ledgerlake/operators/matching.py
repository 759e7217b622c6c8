"""Candidate generation and one-to-one selection for reconciliation.

Band joins (``|date_a - date_b| <= d``, amounts within a relative
tolerance) plan as a nested-loop join in Spark when written literally.
``band_join`` turns them into an equi-join on bucket numbers: the left row
gets exactly one bucket per banded dimension, the right row is repeated
into the (at most two or three) buckets its band can reach, and the exact
predicate is re-applied after the join.  Every candidate pair is produced
exactly once, and the work grows with the number of true candidates, not
with the product of the two sides.

Where only the best partner counts and nearer amounts are better,
``nearest_in_amount`` takes the place of all pairs in a band: it returns a
bounded number of pairs per row, however dense the data.  Where any amount
in the band will do and the earliest partner counts, ``first_in_band`` does
the same.

``mutual_best`` keeps pairs that rank first on both sides (two windows over
the candidates, each partitioned by one side's id).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DayBand:
    """``lo <= right_day - left_day <= hi`` on two date columns."""
    left: str
    right: str
    lo: int
    hi: int


@dataclass(frozen=True)
class RatioBand:
    """``|right - left| / left <= tol`` on two positive amount columns."""
    left: str
    right: str
    tol: float


@dataclass(frozen=True)
class AbsBand:
    """``|right - left| <= tol`` on two amount columns."""
    left: str
    right: str
    tol: float


_EPS = 1e-9
SORTED_ROWS = 250_000  # of a search, in one task: their sorts then stay in memory


def _day_number(c: str) -> Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def _ratio_buckets(b: RatioBand, bands: int = 1) -> tuple[Column, Column]:
    """Bucket of a left amount, and all buckets that the band of a right amount reaches; one is ``bands`` bands wide."""
    # right in [left*(1-tol), left*(1+tol)]  <=>  left in [right/(1+tol), right/(1-tol)]
    width = bands * (math.log(1 + b.tol) - math.log(1 - b.tol))
    rv = F.ln(F.col(b.right))
    return F.floor(F.ln(F.col(b.left)) / width), F.sequence(
        F.floor((rv - math.log(1 + b.tol) - _EPS) / width), F.floor((rv - math.log(1 - b.tol) + _EPS) / width))


def band_join(left: DataFrame, right: DataFrame, on=(), bands=(), how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` plus band conditions, evaluated with bucket keys.

    ``left`` and ``right`` must not share column names except the ``on``
    columns.  Only ``inner`` joins are supported: unmatched rows are added
    back by the caller with an anti join where needed.
    """
    if how != "inner":
        raise ValueError("band_join supports inner joins")
    on = [on] if isinstance(on, str) else list(on)
    lkeys, rkeys, exact = [], [], []
    l, r = left, right
    for i, b in enumerate(bands):
        lk, rk = f"_bl{i}", f"_br{i}"
        if isinstance(b, DayBand):
            width = b.hi - b.lo + 1
            l = l.withColumn(lk, F.floor(_day_number(b.left) / width))
            rd = _day_number(b.right)
            r = r.withColumn(rk, F.explode(F.sequence(F.floor((rd - b.hi) / width),
                                                      F.floor((rd - b.lo) / width))))
            diff = F.datediff(F.col(b.right), F.col(b.left))
            exact.append((diff >= b.lo) & (diff <= b.hi))
        elif isinstance(b, RatioBand):
            in_left, in_right = _ratio_buckets(b)
            l = l.where(F.col(b.left) > 0).withColumn(lk, in_left)
            r = r.where(F.col(b.right) > 0).withColumn(rk, F.explode(in_right))
            exact.append(F.abs(F.col(b.right) - F.col(b.left)) / F.col(b.left) <= b.tol)
        elif isinstance(b, AbsBand):
            width = 2 * b.tol if b.tol > 0 else 1.0
            l = l.withColumn(lk, F.floor(F.col(b.left) / width))
            rv = F.col(b.right)
            r = r.withColumn(rk, F.explode(F.sequence(
                F.floor((rv - b.tol - _EPS) / width), F.floor((rv + b.tol + _EPS) / width))))
            exact.append(F.abs(F.col(b.right) - F.col(b.left)) <= b.tol)
        else:
            raise TypeError(b)
        lkeys.append(lk)
        rkeys.append(rk)
    cond = None
    for k in on:
        c = l[k] == r[k]
        cond = c if cond is None else cond & c
    for lk, rk in zip(lkeys, rkeys):
        c = l[lk] == r[rk]
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, "inner")
    for k in on:
        joined = joined.drop(r[k])
    for e in exact:
        joined = joined.where(e)
    return joined.drop(*lkeys, *rkeys)


def _carried(left: DataFrame, right: DataFrame, left_id: str, right_id: str, amount: RatioBand, keep: list) -> tuple[list, list]:
    """Columns that the rows of either side bring into a search: id, amount and those to keep, each from one side."""
    of_left = [c for c in keep if c in left.columns]
    return (list(dict.fromkeys([left_id, amount.left, *of_left])),
            list(dict.fromkeys([right_id, amount.right, *(c for c in keep if c not in of_left)])))


def _dealt(rows: DataFrame, keys: list, expected: int) -> DataFrame:
    """Rows put together by ``keys`` in tasks of about ``SORTED_ROWS``; few rows are left to Spark.

    Spark sizes its tasks by the packed bytes of a shuffle, of which rows as narrow as these take
    many times as much when they are sorted.
    """
    tasks = math.ceil(expected / SORTED_ROWS)
    return rows.repartition(tasks, *keys) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def nearest_in_amount(left: DataFrame, right: DataFrame, left_id: str, right_id: str, days: int, amount: RatioBand,
                      day: tuple[str, str], on=(), keep=(), sizes: tuple[int, int] = (0, 0)) -> DataFrame:
    """Ids of the nearest partners in amount of every row for every day gap of 0 to ``days``: one not above it, one not below.

    Both sides are searched, so the result holds each left row's and each right row's best pair
    under any order that, for a given day gap, prefers the nearer amount and then the smaller id.
    Pairs satisfy the amount band and agree in the ``on`` columns; each is returned once, or with the
    columns ``keep`` of either side, which spare a join by id, as often as it is found.
    Rows of one day gap and amount bucket are sorted together, and running windows find the
    latest row of the other side, so no pair is formed that is not returned.  ``sizes``, about how many
    rows either side has, sets the number of tasks.
    """
    on, keep, (left_day, right_day) = list(on), list(keep), day
    keys = [*on, "_day", "_gap", "_bucket"]
    of_left, of_right = _carried(left, right, left_id, right_id, amount, keep)
    in_left, in_right = _ratio_buckets(amount, bands=4)  # wide ones repeat fewer rows
    l = left.where(F.col(amount.left) > 0).select(
        *on, F.struct(*of_left).alias("_l"), F.col(left_day).alias("_from"), F.col(amount.left).alias("_amount"),
        in_left.alias("_bucket"), F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("_shift"))
    l = l.select(*on, "_l", "_amount", "_bucket", F.date_add("_from", F.col("_shift")).alias("_day"), F.abs("_shift").alias("_gap"))
    r = right.where(F.col(amount.right) > 0).select(
        *on, F.struct(*of_right).alias("_r"), F.col(right_day).alias("_day"),
        F.col(amount.right).alias("_amount"), F.explode(in_right).alias("_bucket"))
    r = r.withColumn("_gap", F.explode(F.sequence(F.lit(0), F.lit(days))))
    rows = _dealt(l.unionByName(r, allowMissingColumns=True), keys, sizes[0] * (2 * days + 1) + sizes[1] * (days + 1))
    # of equal amounts, each direction shows one side to the other, smallest id last
    is_right, ids = F.col("_r").isNotNull(), [F.col(f"_l.{left_id}").desc(), F.col(f"_r.{right_id}").desc()]
    up = Window.partitionBy(*keys).orderBy(F.col("_amount").asc(), is_right.asc(), *ids)
    down = Window.partitionBy(*keys).orderBy(F.col("_amount").desc(), is_right.desc(), *ids)
    pairs = rows.select(*[F.struct(*[F.last(side, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(side)
                                     for side in ("_l", "_r")]).alias(name) for name, w in (("_up", up), ("_down", down))])
    pairs = pairs.select(F.explode(F.array("_up", "_down")).alias("_pair")).select("_pair.*")
    pairs = pairs.where("_l IS NOT NULL AND _r IS NOT NULL").select("_l.*", "_r.*")
    near = F.abs(F.col(amount.right) - F.col(amount.left)) / F.col(amount.left) <= amount.tol
    pairs = pairs.where(near).select(left_id, right_id, *keep)
    return pairs if keep else pairs.distinct()


def nearest_on_other_days(left: DataFrame, right: DataFrame, left_id: str, right_id: str, days: int | str, amount: RatioBand,
                          day: tuple[str, str], side: str = "left", keep=(), expected: int = 0) -> DataFrame:
    """Ids of the nearest partners in amount of every row of ``side`` for every day 1 to ``days`` away: one not above it, one not below.

    As ``nearest_in_amount``, but the other side is only searched and so not repeated: cheap where
    few rows ask.  ``days`` may name a column of ``side`` with each row's own number of days.
    ``expected``, about how many rows are offered and asked for all days together, sets the number of tasks.
    """
    keep = list(keep)
    of_left, of_right = _carried(left, right, left_id, right_id, amount, keep)
    of_rows, of_others = (of_left, of_right)[::1 if side == "left" else -1]
    (rows, row_id, row_amount, row_day), (others, other_id, other_amount, other_day) = (
        (left, left_id, amount.left, day[0]), (right, right_id, amount.right, day[1]))[::1 if side == "left" else -1]
    width = 4 * (math.log(1 + amount.tol) - math.log(1 - amount.tol))
    reach = _EPS - math.log(1 - amount.tol)
    near = F.sequence(*[F.floor((F.ln(row_amount) + r) / width) for r in (-reach, reach)])
    asked = rows.where(F.col(row_amount) > 0).select(F.struct(*of_rows).alias("_row"), F.col(row_day).alias("_from"),
                                                     F.col(row_amount).alias("_amount"), F.explode(near).alias("_bucket"),
                                                     (F.col(days) if isinstance(days, str) else F.lit(days)).alias("_days"))
    shifts = F.array_remove(F.sequence(-F.col("_days"), F.col("_days")), 0)
    asked = asked.select("*", F.explode(shifts).alias("_shift")).select("_row", "_amount", "_bucket", F.date_add("_from", F.col("_shift")).alias("_day"))
    offered = others.where(F.col(other_amount) > 0).select(
        F.struct(*of_others).alias("_other"), F.col(other_amount).alias("_amount"),
        F.floor(F.ln(other_amount) / width).alias("_bucket"), F.col(other_day).alias("_day"))
    last = [F.col("_row").isNotNull(), F.col(f"_other.{other_id}").desc()]
    found = [F.last("_other", ignorenulls=True).over(Window.partitionBy("_day", "_bucket").orderBy(order, *last).rowsBetween(Window.unboundedPreceding, 0))
             for order in (F.col("_amount").asc(), F.col("_amount").desc())]
    searched = _dealt(offered.unionByName(asked, allowMissingColumns=True), ["_day", "_bucket"], expected)
    pairs = searched.select("_row", found[0].alias("_below"), found[1].alias("_above"))
    pairs = pairs.where("_row IS NOT NULL").select("_row", F.explode(F.array_distinct(F.array("_below", "_above"))).alias("_other"))
    pairs = pairs.where("_other IS NOT NULL").select("_row.*", "_other.*")
    return pairs.where(F.abs(F.col(amount.right) - F.col(amount.left)) / F.col(amount.left) <= amount.tol).select(left_id, right_id, *keep)


def _ratio_limits(b: RatioBand, side: str) -> tuple[Column, Column]:
    """Smallest and largest amount of the other side that satisfies the band of an amount of ``side``.

    Products are rounded, so the band's own condition decides between the numbers next to them.
    """
    x = F.col(b.left if side == "left" else b.right)

    def inside(y: Column) -> Column:
        return F.abs(y - x) / (x if side == "left" else y) <= b.tol

    def around(y: Column) -> Column:
        return F.filter(F.transform(F.sequence(F.lit(-8), F.lit(8)), lambda step: y + step * (y * 2.0 ** -53)), inside)
    low, high = (x * (1 - b.tol), x * (1 + b.tol)) if side == "left" else (x / (1 + b.tol), x / (1 - b.tol))
    return F.array_min(around(low)), F.array_max(around(high))


def first_in_band(left: DataFrame, right: DataFrame, left_id: str, right_id: str, days: DayBand, amount: RatioBand,
                  side: str = "left", n: int = 1, on=()) -> DataFrame:
    """Ids of the first ``n`` partners of every row of ``side``: fewest days apart, then smallest id.

    Pairs satisfy both bands and agree in the ``on`` columns.  Amounts are cut into blocks a little
    narrower than the band, so what a row reaches is the upper end of one block and the lower end of
    the next: a running minimum over each block's sorted amounts answers every row, without pairs.
    """
    on = list(on)
    rows, others, row_id, other_id, row_day, other_day, other_amount, sign = (
        (left, right, left_id, right_id, days.left, days.right, amount.right, 1) if side == "left"
        else (right, left, right_id, left_id, days.right, days.left, amount.left, -1))
    width = (math.log(1 + amount.tol) - math.log(1 - amount.tol)) * (1 - _EPS)

    def block(value) -> Column:
        return F.floor(F.ln(value) / width)
    low, high = _ratio_limits(amount, side)
    asked = rows.dropna(subset=[*on, row_day]).where((F.col(amount.left if side == "left" else amount.right) > 0)).select(
        *on, F.col(row_id).alias("_row"), F.col(row_day).alias("_from"), low.alias("_low"), high.alias("_high"))
    asked = asked.select("*", F.explode(F.sequence(block("_low"), block("_high"))).alias("_block"))
    asked = asked.select("*", F.explode(F.sequence(F.lit(days.lo), F.lit(days.hi))).alias("_gap"))
    upper = F.col("_block") == block("_low")
    asked = asked.select(*on, "_row", "_gap", "_block", F.date_add("_from", sign * F.col("_gap")).alias("_day"),
                         F.when(upper, -1).otherwise(1).alias("_way"), F.when(upper, -F.col("_low")).otherwise(F.col("_high")).alias("_at"))
    offered = others.dropna(subset=[*on, other_day]).where(F.col(other_amount) > 0).select(
        *on, F.struct(F.col(other_id).alias("id")).alias("_other"), F.col(other_day).alias("_day"), block(other_amount).alias("_block"),
        F.col(other_amount).alias("_at"), F.explode(F.array(F.lit(-1), F.lit(1))).alias("_way"))
    offered = offered.withColumn("_at", F.col("_way") * F.col("_at"))
    seen = offered.unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy(*on, "_day", "_block", "_way").orderBy("_at", F.col("_gap").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    for k in range(n):
        # the greater of a row and the least before it goes on to the search for the next least
        seen = seen.withColumn(f"_least{k}", F.min("_other").over(before))
        seen = seen.withColumn("_other", F.when(F.col("_other").isNotNull() & F.col(f"_least{k}").isNotNull(), F.greatest("_other", f"_least{k}")))
    pairs = seen.where("_gap IS NOT NULL").select("_row", "_gap", F.explode(F.array(*[f"_least{k}" for k in range(n)])).alias("_other"))
    pairs = rank_within(pairs.where("_other IS NOT NULL"), "_row", ["_gap", "_other"], "_rank").where(F.col("_rank") <= n)
    return pairs.select(F.col("_row").alias(row_id), F.col("_other.id").alias(other_id)).select(left_id, right_id)


def rank_within(df: DataFrame, partition, order, name: str) -> DataFrame:
    w = Window.partitionBy(*([partition] if isinstance(partition, str) else partition)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def mutual_best(cands: DataFrame, left_id: str, right_id: str, left_order, right_order,
                keep=None) -> DataFrame:
    """Pairs ranked first for their left id and for their right id.

    ``left_order`` ranks the candidates of one left row (ending with the right
    id as a unique tiebreak); ``right_order`` ranks those of one right row.
    ``keep`` is an optional extra condition on the ranks (``_rank_l``,
    ``_rank_r``) replacing the default "first on both sides".
    """
    ranked = rank_within(cands, left_id, left_order, "_rank_l")
    ranked = rank_within(ranked, right_id, right_order, "_rank_r")
    cond = keep if keep is not None else (F.col("_rank_l") == 1) & (F.col("_rank_r") == 1)
    return ranked.where(cond)
