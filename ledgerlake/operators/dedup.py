"""Keeping one row per key.

``latest_version`` picks, per key, the row that is greatest under an
ordering given as a list of columns (compared left to right; NULL is
lowest), with the remaining columns as a final tiebreak so full ties
resolve the same way on every run.  It is a ``row_number() == 1`` filter:
Spark plans it as a window group limit that keeps only the top row of each
key within every map partition before the shuffle, so repeated versions of
a hot key are folded early instead of being shipped and sorted together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _top_per_key(df: DataFrame, keys, sort) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_version(df: DataFrame, keys, order) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys]
    sort = [_as_col(c).desc_nulls_last() for c in order]
    if rest:
        # one struct of the remaining columns: compared field by field, NULL lowest
        sort.append(F.struct(*rest).desc_nulls_last())
    return _top_per_key(df, keys, sort)


def desc_nulls_low(c) -> Column:
    """Ordering element for 'greater wins, NULL lowest' (the default)."""
    return _as_col(c)


def asc_wins(c) -> Column:
    """Ordering element for 'smaller wins' on numbers (NULL still lowest)."""
    return -_as_col(c)


def present(c) -> Column:
    """Ordering element that prefers a non-NULL value."""
    return _as_col(c).isNotNull()


def distinct_by(df: DataFrame, keys, cols=None) -> DataFrame:
    """One row per key where rows sharing a key are known to be identical copies.

    Copies are collapsed with ``distinct`` over the needed columns, a hash
    aggregate with map-side combine (``dropDuplicates`` would plan a
    sort-based aggregate of ``first`` values for string columns).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = list(cols) if cols is not None else list(df.columns)
    return df.select(*keys, *[c for c in cols if c not in keys]).distinct()
