"""Ways to run caller-supplied Python over DataFrames.

Prefer native expressions; these are for logic Spark cannot express.  All run
on Arrow batches inside tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def map_column(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], return_type: str,
               out: str | None = None) -> DataFrame:
    """Apply a vectorised Series -> Series function to one column."""
    udf = pandas_udf(fn, return_type)
    return df.withColumn(out or col, udf(F.col(col)))


def group_reduce(df: DataFrame, keys: list[str], col: str, fn: Callable[[pd.Series], float],
                 out: str = "value", salt_buckets: int = 64) -> DataFrame:
    """One value per group from a decomposable reduction ``fn`` (sum, min, max, ...).

    ``fn`` must satisfy ``fn(a ++ b) == fn([fn(a), fn(b)])``.  It runs first on up to
    ``salt_buckets`` slices of each group and then on the slices' results, so a group
    holding most rows is still reduced by many tasks.
    """
    @pandas_udf("double")
    def reduce_udf(s: pd.Series) -> float:
        return float(fn(s.dropna())) if s.notna().any() else None
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)))
    partial = salted.groupBy(*keys, "__salt").agg(reduce_udf(F.col(col).cast("double")).alias("__p"))
    return partial.groupBy(*keys).agg(reduce_udf(F.col("__p")).alias(out))


def group_apply(df: DataFrame, keys: list[str], order: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                schema: str) -> DataFrame:
    """Apply ``fn`` to each group's rows, sorted by ``order`` inside the function.

    Each group is one pandas frame in one task, so ``keys`` must identify bounded
    groups (one series, one device, one document).
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="stable").reset_index(drop=True))

    return df.groupBy(*keys).applyInPandas(run, schema)


def column_fn(fn: Callable[[Column], Column]) -> Callable[[DataFrame, str, str], DataFrame]:
    """Lift a Column -> Column function (a pluggable scorer or density) to a DataFrame step."""
    return lambda df, col, out: df.withColumn(out, fn(F.col(col)))
