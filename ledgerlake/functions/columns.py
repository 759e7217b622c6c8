"""Column expressions shared by the jobs (all JVM-side built-ins, no UDFs)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PART = "_null_"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_date(d) -> Column:
    """A DATE literal from a ``date`` or ``'yyyy-MM-dd'`` text."""
    if isinstance(d, _dt.date):
        d = d.isoformat()
    return F.to_date(F.lit(str(d)))


def lit_ts(ts) -> Column:
    if isinstance(ts, _dt.datetime):
        ts = ts.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(ts, _dt.date):
        ts = ts.isoformat() + " 00:00:00"
    return F.to_timestamp(F.lit(str(ts)))


def as_date(d) -> _dt.date:
    if isinstance(d, _dt.datetime):
        return d.date()
    if isinstance(d, _dt.date):
        return d
    return _dt.date.fromisoformat(str(d)[:10])


# ------------------------------------------------------------------ text

def blank_to_null(c) -> Column:
    """Trimmed text, empty string -> NULL."""
    t = F.trim(col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def clean_text(c, default: str | None = None) -> Column:
    """``COALESCE(NULLIF(TRIM(x), ''), default)``."""
    t = blank_to_null(c)
    return t if default is None else F.coalesce(t, F.lit(default))


def norm_code(c) -> Column:
    """Case- and space-insensitive lookup key: lower-cased trimmed text."""
    return F.lower(F.trim(col(c)))


def title_case(c) -> Column:
    """Trimmed text in Title case (first letter of each word upper)."""
    return F.initcap(F.lower(F.trim(col(c))))


def digits_only(c) -> Column:
    """Every non-digit removed, NULL when nothing is left."""
    d = F.regexp_replace(col(c), r"\D", "")
    return F.when(d == "", F.lit(None).cast("string")).otherwise(d)


def try_bigint(c) -> Column:
    """BIGINT value of text or a number; unparsable -> NULL."""
    return col(c).try_cast("bigint")


def int_before_dot(c) -> Column:
    """Integer value of numeric text such as ``'8691788.0'`` (bad text -> NULL)."""
    return try_bigint(F.split_part(F.trim(col(c)), F.lit("."), F.lit(1)))


# ------------------------------------------------------------------ numbers

def clamp_nonneg(c, null_to_zero: bool = False) -> Column:
    """Negative -> 0; NULL stays NULL unless ``null_to_zero``."""
    x = col(c)
    out = F.when(x < 0, F.lit(0)).otherwise(x)
    return F.coalesce(out, F.lit(0)) if null_to_zero else out


def safe_div(a, b) -> Column:
    """a / b as double, NULL when b is 0 or NULL (never raises under ANSI)."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def pct(num, den, digits: int = 2) -> Column:
    """round(100 * num / den, digits), NULL when den is 0 or NULL.

    Multiplied before dividing, left to right as written, so exact halves
    such as 32.575 round up instead of landing just below in floating point.
    """
    return F.round(F.try_divide(F.lit(100.0) * col(num).cast("double"), col(den).cast("double")), digits)


def days_between(later, earlier) -> Column:
    """Whole days ``later - earlier`` (dates)."""
    return F.datediff(col(later), col(earlier))


# ------------------------------------------------------------------ dates

def date_key(c) -> Column:
    """yyyyMMdd integer key of a date."""
    return F.date_format(col(c), "yyyyMMdd").cast("int")


def decode_yyyymmdd(c) -> Column:
    """Date from a yyyyMMdd number stored as DOUBLE/BIGINT; impossible dates -> NULL."""
    n = col(c)
    txt = F.when(n.isNotNull() & (n == F.floor(n)), F.format_string("%08d", n.cast("bigint")))
    return F.try_to_date(txt, "yyyyMMdd")


def parse_text_date(c) -> Column:
    """Date from 'yyyy-MM-dd' or 'yyyy/MM/dd' text, with or without a time of day; anything else -> NULL."""
    t = F.regexp_replace(F.trim(col(c)), r"^(\d{4}[-/]\d{2}[-/]\d{2}) \d{2}:\d{2}:\d{2}$", "$1")
    return F.coalesce(F.try_to_date(t, "yyyy-MM-dd"), F.try_to_date(t, "yyyy/MM/dd"))


def month_start_from_yyyymm(c) -> Column:
    """First day of the month of a yyyyMM number."""
    return F.try_to_date(F.format_string("%06d", col(c)), "yyyyMM")


def iso_weekday(c) -> Column:
    """ISO weekday, Monday = 1 .. Sunday = 7."""
    return (F.weekday(col(c)) + 1).cast("int")


# ------------------------------------------------------------------ keys

def surrogate_key(*cols) -> Column:
    """md5 hex of the parts joined by '-', NULL parts written '_null_'."""
    parts = [F.coalesce(col(c).cast("string"), F.lit(NULL_PART)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def md5_text(c) -> Column:
    return F.md5(col(c).cast("string"))
