"""Column profiles and fitted distributions, each as one or two aggregations.

Every function returns a small DataFrame (one row per column, group or point)
computed by Spark.  Only the hull and kernel-density points pass small,
bounded lists through the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, cols: list[str], normalize: bool = False) -> DataFrame:
    """Rows per distinct combination of ``cols`` without NULL, most frequent first;
    with ``normalize``, also its share."""
    counts = df.dropna(subset=cols).groupBy(*cols).agg(F.count("*").alias("count"))
    if normalize:
        counts = counts.withColumn("share", F.col("count") / F.lit(df.dropna(subset=cols).count()))
    return counts.sort(F.desc("count"), *cols)


def cardinality(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct non-NULL values per column, from one aggregation."""
    cols = cols or df.columns
    row = df.agg(*[F.count_distinct(c).alias(c) for c in cols])
    return row.unpivot([], cols, "column", "distinct_values")


def detect_categoricals(df: DataFrame, limit: int = 10, cols: list[str] | None = None) -> DataFrame:
    """Columns with fewer than ``limit`` distinct values."""
    return cardinality(df, cols).withColumn("categorical", F.col("distinct_values") < limit)


def range_check(df: DataFrame, cols: list[str], lo: float = -1.0, hi: float = 1.0) -> DataFrame:
    """Minimum and maximum per column and whether either leaves [lo, hi]."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    row = df.agg(*aggs)
    per = row.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__min").alias("min"),
                                                  F.col(f"{c}__max").alias("max")) for c in cols])).alias("s"))
    return per.select("s.*").withColumn("out_of_range", (F.col("min") < lo) | (F.col("max") > hi))


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL (a NULL group is still a group)."""
    r = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__k_{k}"]) for k in keys]
    return left.join(r, cond).drop(*[f"__k_{k}" for k in keys])


def box_stats(df: DataFrame, col: str, by: list[str] | None = None) -> DataFrame:
    """Linearly interpolated quartiles, IQR and whiskers (the farthest points within 1.5 IQR).

    One aggregation finds the quartiles per group; a second pass over the rows, joined
    to those per-group numbers, finds the whiskers and counts the points beyond them.
    """
    by = by or []
    if not by:
        # One group: attach a constant key so the fences join like the grouped case.
        return box_stats(df.withColumn("__all", F.lit(0)), col, ["__all"]).drop("__all")
    x = F.col(col).cast("double")
    quart = df.groupBy(*by).agg(F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
                                F.count(x).alias("n"))
    quart = quart.select(*by, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = _join_on_keys(df.select(*by, x.alias("__x")), quart.select(*by, "q1", "q3", "iqr"), by)
    inside = (F.col("__x") >= F.col("q1") - 1.5 * F.col("iqr")) & (F.col("__x") <= F.col("q3") + 1.5 * F.col("iqr"))
    whiskers = fences.groupBy(*by).agg(
        F.min(F.when(inside, F.col("__x"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("__x"))).alias("upper_whisker"),
        F.count_if(F.col("__x").isNotNull() & ~inside).alias("outliers"))
    return _join_on_keys(quart, whiskers, by)


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width counts between the column's minimum and maximum; the maximum falls in the last bin."""
    x = F.col(col).cast("double")
    lo, hi = df.agg(F.min(x), F.max(x)).first()
    if lo is None:
        return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, count bigint")
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = df.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count("*").alias("count"))
    every = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (every.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * width).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce("count", F.lit(0)).alias("count")))


def cov_corr(df: DataFrame, x: str, y: str) -> DataFrame:
    """Sample covariance and Pearson r over rows where both are present; r is NULL for a constant column."""
    both = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return both.agg(F.covar_samp(x, y).alias("covariance"),
                    F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("pearson_r"),
                    F.count("*").alias("n"))


def corr_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations of every pair, all moments in one aggregation."""
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            ok = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(ok, F.col(a).cast("double")), F.when(ok, F.col(b).cast("double"))
            aggs.append(F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"{i}__{b}"))
    row = df.agg(*aggs).first()
    out = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            r = row[f"{i}__{b}"]
            out.append((a, b, r))
            if a != b:
                out.append((b, a, r))
    return df.sparkSession.createDataFrame(out, "x string, y string, r double")


def top_correlates(matrix: DataFrame, target: str, k: int) -> DataFrame:
    """The ``k`` columns most correlated with ``target`` by magnitude (a top-k report)."""
    return (matrix.filter((F.col("x") == target) & (F.col("y") != target) & F.col("r").isNotNull())
            .orderBy(F.abs("r").desc(), "y").limit(k))


# --------------------------------------------------------------------------- fitted distributions


def fit_gaussian(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Mean and population standard deviation per column (and group)."""
    by = by or []
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_std")]
    return df.groupBy(*by).agg(*aggs)


def gaussian_logpdf(x: Column, mean: Column, std: Column) -> Column:
    return -F.log(std) - 0.5 * math.log(2 * math.pi) - 0.5 * F.pow((x - mean) / std, 2)


def fit_laplace(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Location = median; scale = mean absolute deviation from the median."""
    if not by:
        return fit_laplace(df.withColumn("__all", F.lit(0)), cols, ["__all"]).drop("__all")
    med = df.groupBy(*by).agg(*[F.median(c).alias(f"{c}_loc") for c in cols])
    keyed = med.withColumnsRenamed({c: f"__k_{c}" for c in by})
    same = [F.col(c).eqNullSafe(F.col(f"__k_{c}")) for c in by]  # NULL is a group of its own
    return df.join(keyed, same).groupBy(*by).agg(
        *[F.first(f"{c}_loc").alias(f"{c}_loc") for c in cols],
        *[F.avg(F.abs(F.col(c) - F.col(f"{c}_loc"))).alias(f"{c}_scale") for c in cols])


def laplace_logpdf(x: Column, loc: Column, scale: Column) -> Column:
    return -F.log(2 * scale) - F.abs(x - loc) / scale


def kde(df: DataFrame, col: str, points: list[float], bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density at the given points.

    The points are a short parameter list, applied as literal columns, so the data is
    read once and reduced by one aggregation.  Without a bandwidth, Scott's rule
    ``std * n ** (-1/5)`` is used.
    """
    x = F.col(col).cast("double")
    valid = df.filter(x.isNotNull())
    if bandwidth is None:
        n, sd = valid.agg(F.count("*"), F.stddev_samp(x)).first()
        bandwidth = (sd or 1.0) * (n ** -0.2) if n else 1.0
    h = float(bandwidth)
    norm = 1.0 / (h * math.sqrt(2 * math.pi))
    aggs = [F.avg(F.exp(-0.5 * F.pow((x - F.lit(float(p))) / h, 2))).alias(f"d{i}") for i, p in enumerate(points)]
    row = valid.agg(*aggs).first()
    rows = [(float(p), None if row[f"d{i}"] is None else row[f"d{i}"] * norm) for i, p in enumerate(points)]
    return df.sparkSession.createDataFrame(rows, "point double, density double")


# --------------------------------------------------------------------------- hull and extent


def _hull(points: np.ndarray) -> np.ndarray:
    """Andrew's monotone chain: hull vertices counter-clockwise, collinear points dropped."""
    pts = np.unique(points, axis=0)
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in pts[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return np.array(lower[:-1] + upper[:-1])


def convex_hull(df: DataFrame, x: str, y: str, fan_in: int = 16) -> DataFrame:
    """Convex-hull vertices of a point table.

    Each partition reduces its points to their hull; partial hulls are then merged
    in groups of ``fan_in`` (the hull of a union is the hull of the parts' hulls)
    until one group is left, so only hull vertices move between stages.
    """
    def hull_of(batches):
        parts = [b[["x", "y"]].to_numpy(dtype=float) for b in batches]
        pts = np.concatenate(parts) if parts else np.empty((0, 2))
        pts = pts[~np.isnan(pts).any(axis=1)]
        if len(pts):
            h = _hull(pts)
            yield pd.DataFrame({"x": h[:, 0], "y": h[:, 1]})

    cur = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")) \
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    cur = cur.mapInPandas(hull_of, "x double, y double")
    parts = cur.rdd.getNumPartitions()
    while parts > 1:
        parts = max(1, parts // fan_in)
        cur = cur.coalesce(parts).mapInPandas(hull_of, "x double, y double")
    return cur


def extent(df: DataFrame, x: str, y: str) -> DataFrame:
    """Bounding box and its area."""
    return df.agg(F.min(x).alias("x_min"), F.max(x).alias("x_max"), F.min(y).alias("y_min"), F.max(y).alias("y_max")) \
        .withColumn("box_area", (F.col("x_max") - F.col("x_min")) * (F.col("y_max") - F.col("y_min")))
