"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import UTC

MICROS_PER_DAY = 86_400_000_000


def ts_lit(value: dt.datetime) -> Column:
    """An instant as a TIMESTAMP literal, independent of the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    micros = int((value - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def ntz_lit(value: dt.datetime) -> Column:
    """The UTC wall-clock time of an instant as a TIMESTAMP_NTZ literal.

    Built from text, so neither the session nor the Python time zone applies.
    """
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_text(col: Column | str) -> Column:
    """A TIMESTAMP as 'yyyy-MM-dd HH:mm:ss.ffffff' in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    of_day = micros - F.floor(micros / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    return F.format_string(
        "%s %02d:%02d:%02d.%06d",
        F.date_format(utc_date(c), "yyyy-MM-dd"),
        (of_day / 3_600_000_000).cast("int"),
        ((of_day % 3_600_000_000) / 60_000_000).cast("int"),
        ((of_day % 60_000_000) / 1_000_000).cast("int"),
        (of_day % 1_000_000).cast("int"),
    )


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def dec(value: str | int | Decimal) -> Column:
    """An exact decimal literal (never a double)."""
    d = Decimal(str(value))
    digits = len(d.as_tuple().digits)
    scale = max(0, -d.as_tuple().exponent)
    precision = max(digits, scale + 1, 1)
    return F.lit(str(d)).cast(f"decimal({precision},{scale})")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def false_if_null(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def check_passes(pred: Column) -> Column:
    """A CHECK constraint: a NULL outcome passes, as in SQL DDL."""
    return F.coalesce(pred, F.lit(True))


def exact_product(a: Column | str, b: Column | str, precision: int = 32, scale: int = 12) -> Column:
    """shares x price-like product, kept exact at a narrower decimal type.

    decimal(18,8) x decimal(19,4) has at most 12 fraction digits, so the cast
    loses nothing; the narrower type keeps later sums and differences exact.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return (a * b).try_cast(f"decimal({precision},{scale})")


def round_half_up(col: Column, scale: int, precision: int = 19) -> Column:
    """Round half away from zero to ``scale`` places as decimal(precision, scale)."""
    return F.round(col, scale).try_cast(f"decimal({precision},{scale})")


def ratio_to_tenths(num: Column, den: Column) -> Column:
    """100 x num / den of exact decimals to one place, half to even; 0 unless den > 0.

    Ties are decided from the remainder of the whole division, not from a
    quotient that was rounded before.
    """
    whole = F.abs(num) * F.lit(1000)
    tenths = F.call_function("div", whole, den)
    left = whole % den
    up = (left > den - left) | ((left == den - left) & (tenths % 2 == 1))
    return F.when(den > 0, F.signum(num) * (tenths + up.cast("int")) / F.lit(10.0)).otherwise(F.lit(0.0))


def safe_ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """num / den x scale as a double, 0 unless den > 0."""
    return F.when(den > 0, (num.cast("double") / den.cast("double")) * F.lit(scale)).otherwise(F.lit(0.0))


def title_words(col: Column) -> Column:
    """'market_data_freshness' -> 'Market Data Freshness'."""
    return F.initcap(F.lower(F.regexp_replace(col, "_", " ")))
