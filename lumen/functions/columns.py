"""Scalar column helpers.

All helpers return ``Column`` expressions built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MICROS = 15 * 60 * 1_000_000
DAY = dt.timedelta(days=1)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time (or a date's midnight)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))


def day_of(ts: str | Column) -> Column:
    """Calendar day (UTC) of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def in_days(ts: str, first: dt.date, last: dt.date) -> Column:
    """``first <= date(ts) <= last`` written as a range on the raw timestamp.

    A range on the stored column is pushed into the parquet scan as
    ``GreaterThanOrEqual``/``LessThan`` filters; a predicate on ``to_date(ts)``
    would not be.
    """
    col = F.col(ts)
    return (col >= ts_lit(first)) & (col < ts_lit(last + DAY))


def in_window(ts: str, start: dt.datetime, end: dt.datetime) -> Column:
    """Half-open time window ``start <= ts < end`` on the raw column."""
    col = F.col(ts)
    return (col >= ts_lit(start)) & (col < ts_lit(end))


def floor_slot(ts: str | Column, micros: int = SLOT_MICROS) -> Column:
    """Start of the fixed-width slot (default 15 minutes) holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(col) / F.lit(micros)) * F.lit(micros))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as DOUBLE, null when ``den`` is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def percent(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` (multiplied first), null when ``den`` is 0 or null."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double") * 100, d.cast("double"))


def symmetric_deviation(current: Column, previous: Column) -> Column:
    """``100 * |min/max - 1|`` of two non-negative values.

    Null when either is null or both are 0; 100 when exactly one is 0.
    """
    lo = F.least(current, previous)
    hi = F.greatest(current, previous)
    return (F.when(current.isNull() | previous.isNull(), F.lit(None).cast("double"))
             .when((current == 0) & (previous == 0), F.lit(None).cast("double"))
             .otherwise(F.abs(F.try_divide(lo.cast("double"), hi.cast("double")) - 1) * 100))


def symmetric_pct_delta(a: Column, b: Column, digits: int = 1) -> Column:
    """``(a - b) / ((a + b) / 2) * 100`` rounded half-even; null when undefined."""
    raw = F.try_divide((a - b).cast("double"), ((a + b) / 2).cast("double")) * 100
    return F.when(a.isNull() | b.isNull() | ((a + b) == 0), F.lit(None).cast("double")) \
            .otherwise(F.bround(raw, digits))


def md5_bucket(text: Column, n: int) -> Column:
    """``int(md5(text).hexdigest(), 16) % n`` without 128-bit integers.

    The digest is folded 32 bits at a time, Horner style, reducing modulo ``n``
    after each step; every intermediate stays below ``n * 2**32``.
    """
    if not 0 < n < 2 ** 31:
        raise ValueError("n must lie in 1 .. 2**31 - 1")
    digest = F.md5(text)
    acc = F.lit(0).cast("bigint")
    for k in range(4):
        chunk = F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("bigint")
        acc = F.pmod(acc * F.lit(2 ** 32) + chunk, F.lit(n))
    return acc.cast("int")


def gender_label(gender: Column) -> Column:
    """'Female' for 0, 'Male' for 1, other values as decimal text."""
    return (F.when(gender == 0, F.lit("Female"))
             .when(gender == 1, F.lit("Male"))
             .otherwise(gender.cast("string")))


def hash_uniform(*cols: Column) -> Column:
    """A uniform number in [0, 1) derived from a 64-bit hash of ``cols``.

    Deterministic for equal inputs, so seeded random draws are repeatable and
    independent of partitioning and task retries.
    """
    h = F.xxhash64(*cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def latest_non_null(value: str, *order: str) -> Column:
    """The non-null ``value`` of the row with the greatest ``order`` (ties: greatest value)."""
    v = F.col(value)
    key = F.struct(*[F.col(c) for c in order], v)
    return F.max_by(F.when(v.isNotNull(), v), F.when(v.isNotNull(), key))
