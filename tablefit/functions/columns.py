"""Column expressions shared by every operator.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors; none calls back into Python.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
TWO_POW_52 = float(2 ** 52)


def is_finite(c: Column) -> Column:
    """True when a double is neither null, NaN nor infinite.

    Spark orders NaN above every number, so ``abs(c) < inf`` is false for NaN
    and for both infinities; a null becomes false.
    """
    return F.coalesce(F.abs(c) < F.lit(INF), F.lit(False))


def all_finite(arr: Column) -> Column:
    """True when every element of an array is non-null and finite (false for a null array)."""
    return F.coalesce(F.forall(arr, lambda v: F.abs(v) < F.lit(INF)), F.lit(False))


def valid_array(arr: Column, width: Column) -> Column:
    """An array of exactly ``width`` non-null, finite elements."""
    return F.coalesce(arr.isNotNull() & (F.size(arr) == width) & all_finite(arr), F.lit(False))


def dot(a: Column, b: Column) -> Column:
    """Sum of element-wise products, left to right.

    Null when either side is null, holds a null, or the lengths differ
    (``zip_with`` pads the shorter side with nulls).
    """
    return F.aggregate(F.zip_with(a, b, lambda u, v: u * v), F.lit(0.0), lambda acc, v: acc + v)


def sigmoid(z: Column) -> Column:
    """1 / (1 + e^-z); exactly 0 or 1 when saturated, never null or NaN for finite z."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def log_loss(z: Column, y: Column) -> Column:
    """Binary cross-entropy of score z and label y in its stable form.

    max(z, 0) - y*z + ln(1 + e^-|z|) equals -[y ln p + (1-y) ln(1-p)] for
    p = sigmoid(z) but stays finite for any finite z.
    """
    return F.greatest(z, F.lit(0.0)) - y * z + F.log1p(F.exp(-F.abs(z)))


def rms_distance(p: Column, c: Column) -> Column:
    """sqrt(mean((p - c)^2)): Euclidean distance divided by sqrt(width)."""
    sq = F.aggregate(F.zip_with(p, c, lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda acc, v: acc + v)
    return F.sqrt(sq / F.size(p))


def argmin_first(arr: Column) -> Column:
    """0-based index of the smallest element; ties go to the lowest index."""
    return (F.array_position(arr, F.array_min(arr)) - F.lit(1)).cast("int")


def hash_uniform(seed: Column, tag: Column | str, key: Column) -> Column:
    """A repeatable uniform value in (0, 1) from (seed, tag, key).

    The first 13 hex digits (52 bits) of md5('seed:tag:key') as an integer h
    give (h + 0.5) / 2^52.  The value depends only on its inputs, not on
    partitioning or task order, and any SQL engine with md5 reproduces it.
    """
    if isinstance(tag, str):
        tag = F.lit(tag)
    text = F.concat_ws(":", seed.cast("string"), tag, key.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")
    return (h.cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def round_half_even(c: Column, places: int) -> Column:
    """Round a double to ``places`` decimals as printed by NumPy.

    Multiply by 10^places, round half to even on the binary value (``rint``),
    divide back, so 2.5 -> 2 and 1.015 -> 1.01.  Spark's own ``round`` and
    ``bround`` work on the decimal expansion and would give 1.02.
    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)



def utc_date(ts: Column) -> Column:
    """Calendar date of a UTC wall-clock timestamp (TIMESTAMP_NTZ), independent of the session zone."""
    return F.to_date(ts)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds as a double, microseconds kept; no time zone is involved."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(1e6)


def utc_timestamp(text: str) -> Column:
    """A TIMESTAMP_NTZ literal such as '2026-05-01 00:00:00' (UTC wall clock)."""
    return F.lit(text).cast("timestamp_ntz")
