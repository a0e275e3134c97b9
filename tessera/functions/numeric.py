"""Numeric parsing and helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, nothing else.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Markers used by the weather feed: missing, not reported, and trace amount.
MISSING_MARKERS = ("M", "m", "-")
TRACE_MARKERS = ("T", "t")


def trimmed(col: str | Column) -> Column:
    """Text without white space of any kind around it."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\r\f\v"))


def convert_numeric(col: str | Column, trace_value: float = 0.0) -> Column:
    """Raw text to double: missing markers NULL, trace markers ``trace_value``,
    plain decimals their value, anything else NULL.  White space is trimmed first."""
    c = trimmed(col)
    return (F.when(c.isin(*MISSING_MARKERS), F.lit(None).cast("double"))
            .when(c.isin(*TRACE_MARKERS), F.lit(float(trace_value)))
            .when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))
            .otherwise(F.lit(None).cast("double")))


def is_plain_decimal(col: str | Column) -> Column:
    c = trimmed(col)
    return c.rlike(PLAIN_DECIMAL)


def md5_bucket(col: str | Column, seed: int = 42) -> Column:
    """Integer value of the first 8 hex digits of ``md5('<seed>:<value>')``.

    Reproducible on any engine and independent of partitioning, unlike ``rand``.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.concat(F.lit(f"{seed}:"), c.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def safe_div(num: Column, den: Column) -> Column:
    return F.try_divide(num, den)


def sigmoid(z: Column) -> Column:
    """Logistic function, computed stably for large negative inputs."""
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))


def logsumexp(a: Column) -> Column:
    """``log(sum(exp(a)))`` of an array, shifted by its maximum; NULL for an empty array."""
    m = F.array_max(a)
    return F.when(F.size(a) > 0, m + F.log(F.aggregate(a, F.lit(0.0), lambda s, v: s + F.exp(v - m))))


def softmax(a: Column) -> Column:
    lse = logsumexp(a)
    return F.transform(a, lambda v: F.exp(v - lse))


def argmax(a: Column) -> Column:
    """0-based position of the largest value (the first on ties); NULL for an empty array."""
    return F.when(F.size(a) > 0, F.array_position(a, F.array_max(a)) - 1)
