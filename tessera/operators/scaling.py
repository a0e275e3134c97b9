"""Scaling, polynomial terms, vector arithmetic and coordinate-table matrices.

Scalers are fitted with one aggregation and applied as column expressions, so a
fitted scaler is a handful of numbers and applying it adds no shuffle.  Matrices
are coordinate tables ``(i, j, v)``; products join on the inner index and sum per
output cell.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_standard(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[F.avg(c).alias(f"{c}__m") for c in cols], *[F.stddev_pop(c).alias(f"{c}__s") for c in cols]).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in cols}


def standard_scale(df: DataFrame, cols: list[str], fitted: dict | None = None) -> DataFrame:
    """``(x - mean) / sigma`` with the population sigma; a constant column gives 0.

    Pass ``fitted`` (from ``fit_standard`` on training rows) to scale other rows
    with the training statistics.
    """
    fitted = fitted or fit_standard(df, cols)
    out = {}
    for c in cols:
        m, s = fitted[c]
        out[c] = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def fit_minmax(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[F.min(c).alias(f"{c}__lo") for c in cols], *[F.max(c).alias(f"{c}__hi") for c in cols]).first()
    return {c: (row[f"{c}__lo"], row[f"{c}__hi"]) for c in cols}


def minmax_scale(df: DataFrame, cols: list[str], lo: float = 0.0, hi: float = 1.0,
                 fitted: dict | None = None) -> DataFrame:
    """Linear map of each column onto [lo, hi]; a constant column goes to ``lo``."""
    fitted = fitted or fit_minmax(df, cols)
    out = {}
    for c in cols:
        mn, mx = fitted[c]
        if mn is None or mx == mn:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(float(lo)))
        else:
            out[c] = F.lit(float(lo)) + (F.col(c) - F.lit(mn)) / F.lit(mx - mn) * F.lit(float(hi - lo))
    return df.withColumns(out)


def unit_norm_columns(df: DataFrame, cols: list[str], intercept: str | None = "intercept") -> DataFrame:
    """Add an intercept column of ones, then divide each column by its L2 norm over all rows."""
    if intercept:
        df = df.withColumn(intercept, F.lit(1.0))
        cols = [intercept, *cols]
    row = df.agg(*[F.sqrt(F.sum(F.col(c) * F.col(c))).alias(c) for c in cols]).first()
    return df.withColumns({c: F.col(c) / F.lit(row[c]) if row[c] else F.col(c) for c in cols})


def polynomial_terms(cols: list[str], degree: int = 3) -> list[tuple[str, ...]]:
    """Monomials of degree 1..degree as column tuples (no bias term), by degree then input order."""
    return [combo for d in range(1, degree + 1) for combo in itertools.combinations_with_replacement(cols, d)]


def polynomial_features(df: DataFrame, cols: list[str], degree: int = 3) -> DataFrame:
    """Named monomial columns such as ``a``, ``a^2``, ``a b`` (4 inputs at degree 3 give 34)."""
    out = {}
    for combo in polynomial_terms(cols, degree):
        name = " ".join(f"{c}^{n}" if n > 1 else c for c, n in
                        ((c, combo.count(c)) for c in dict.fromkeys(combo)))
        expr = F.lit(1.0)
        for c in combo:
            expr = expr * F.col(c).cast("double")
        out[name] = expr
    return df.select(*[c for c in df.columns if c not in out], *[v.alias(k) for k, v in out.items()])


def cyclical(col: str | Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of a periodic value (hour of day, day of week, month)."""
    c = F.col(col) if isinstance(col, str) else col
    angle = 2 * 3.141592653589793 * c.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


# --------------------------------------------------------------------------- vector columns


def _same_size(a: Column, b: Column) -> Column:
    return (F.size(a) == F.size(b)) & (F.size(a) > 0)


def lp_norm(a: Column, p: float) -> Column:
    s = F.aggregate(a, F.lit(0.0), lambda acc, v: acc + F.pow(F.abs(v), F.lit(float(p))))
    return F.when(F.size(a) > 0, F.pow(s, F.lit(1.0 / p)))


def vector_add(a: Column, b: Column) -> Column:
    return F.when(_same_size(a, b), F.zip_with(a, b, lambda x, y: x + y))


def vector_sub(a: Column, b: Column) -> Column:
    return F.when(_same_size(a, b), F.zip_with(a, b, lambda x, y: x - y))


def vector_scale(a: Column, k: Column | float) -> Column:
    k = k if isinstance(k, Column) else F.lit(float(k))
    return F.when(F.size(a) > 0, F.transform(a, lambda x: x * k))


def vector_dot(a: Column, b: Column) -> Column:
    return F.when(_same_size(a, b), F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v))


def cross3(a: Column, b: Column) -> Column:
    """Cross product of two 3-vectors; other sizes give NULL."""
    ok = (F.size(a) == 3) & (F.size(b) == 3)
    return F.when(ok, F.array(a[1] * b[2] - a[2] * b[1], a[2] * b[0] - a[0] * b[2], a[0] * b[1] - a[1] * b[0]))


# --------------------------------------------------------------------------- coordinate matrices


def _shape(m: DataFrame) -> tuple[int, int]:
    r = m.agg(F.max("i"), F.max("j")).first()
    return (0 if r[0] is None else r[0] + 1, 0 if r[1] is None else r[1] + 1)


def matmul(a: DataFrame, b: DataFrame, check_shape: bool = True) -> DataFrame:
    """Product of coordinate tables (i, j, v): join on a.j = b.i and sum per (i, j).

    A table shows its size by its largest indices; turn ``check_shape`` off where the last
    row or column is all zero and left out.
    """
    if check_shape and _shape(a)[1] != _shape(b)[0]:
        raise ValueError("inner dimensions differ")
    left = a.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("av"))
    right = b.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("bv"))
    return left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("v"))


def transpose(m: DataFrame) -> DataFrame:
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def matrix_add(a: DataFrame, b: DataFrame) -> DataFrame:
    """Cell-wise sum; a cell missing on one side counts as 0."""
    if _shape(a) != _shape(b):
        raise ValueError("shapes differ")
    return a.unionByName(b).groupBy("i", "j").agg(F.sum("v").alias("v"))


def matrix_scale(m: DataFrame, k: float) -> DataFrame:
    return m.withColumn("v", F.col("v") * F.lit(float(k)))


def gram(m: DataFrame) -> DataFrame:
    """``X^T X`` of a coordinate table: pairs of columns meeting in the same row."""
    left = m.select(F.col("i").alias("r"), F.col("j").alias("i"), F.col("v").alias("a"))
    right = m.select(F.col("i").alias("r"), F.col("j"), F.col("v").alias("b"))
    return left.join(right, "r").groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("v"))
