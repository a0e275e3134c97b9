"""Missing-value fills, global imputation, rare-flag removal and z-score outliers.

Fitted statistics are single aggregations, applied back as literals, so applying
them adds no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def fill_missing(df: DataFrame, value: float = 0, cols: list[str] | None = None) -> DataFrame:
    """Constant fill of the numeric columns (or ``cols``)."""
    return df.na.fill(value, subset=cols or numeric_columns(df))


def impute(df: DataFrame, strategies: dict[str, str], fit_rows: DataFrame | None = None) -> DataFrame:
    """Fill each column's NULLs with its global ``mean`` or exact ``median``.

    Statistics come from ``fit_rows`` (for example training rows) when given.
    """
    src = fit_rows if fit_rows is not None else df
    aggs = []
    for c, how in strategies.items():
        if how == "mean":
            aggs.append(F.avg(c).alias(c))
        elif how == "median":
            aggs.append(F.median(c).alias(c))
        else:
            raise ValueError(f"unknown strategy: {how}")
    row = src.agg(*aggs).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(row[c]).cast(df.schema[c].dataType)) for c in strategies})


def remove_rare_flags(df: DataFrame, cols: list[str], min_rate: float = 0.01) -> DataFrame:
    """Drop 0/1 flag columns whose mean is below ``min_rate``."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return df.drop(*[c for c in cols if row[c] is None or row[c] < min_rate])


def outliers_z_score(df: DataFrame, col: str, left: float = 3.0, right: float = 3.0, log_scale: bool = False,
                     action: str = "flag") -> DataFrame:
    """Rows outside ``mean - left*sd`` .. ``mean + right*sd`` (sample sd, optionally of log(x+1)).

    ``action``: ``flag`` adds ``is_outlier``; ``drop`` removes them; ``mode`` replaces
    them with the most frequent inlier value (smallest on ties).
    """
    x = F.log1p(F.col(col)) if log_scale else F.col(col).cast("double")
    m, sd = df.agg(F.avg(x), F.stddev_samp(x)).first()
    if m is None or sd is None:
        outside = F.lit(False)
    else:
        outside = (x < F.lit(m - left * sd)) | (x > F.lit(m + right * sd))
    flagged = df.withColumn("is_outlier", F.coalesce(outside, F.lit(False)))
    if action == "flag":
        return flagged
    if action == "drop":
        return flagged.filter(~F.col("is_outlier")).drop("is_outlier")
    if action == "mode":
        top = (flagged.filter(~F.col("is_outlier") & F.col(col).isNotNull()).groupBy(col).count()
               .orderBy(F.desc("count"), col).first())
        fill = None if top is None else top[col]
        return flagged.withColumn(col, F.when(F.col("is_outlier"), F.lit(fill)).otherwise(F.col(col))) \
            .drop("is_outlier")
    raise ValueError(f"unknown action: {action}")
