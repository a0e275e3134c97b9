"""Categorical fitting and encoders with a static output schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A vocabulary is brought to the driver to freeze the output schema; refuse
# anything that is not a genuine low-cardinality category.
MAX_CATEGORIES = 100_000


def fit_categories(df: DataFrame, col: str, max_categories: int = MAX_CATEGORIES) -> list:
    """Distinct non-NULL values of ``col`` in code-point order (a bounded driver result)."""
    values = (df.select(col).filter(F.col(col).isNotNull()).distinct()
              .orderBy(col).limit(max_categories + 1).collect())
    if len(values) > max_categories:
        raise ValueError(f"{col} has more than {max_categories} categories")
    return [r[0] for r in values]


def label_encode(df: DataFrame, col: str, categories: list, out: str | None = None) -> DataFrame:
    """0-based code of ``col`` among fitted categories; unseen or NULL gives NULL."""
    arr = F.array(*[F.lit(c) for c in categories])
    code = F.array_position(arr, F.col(col)) - 1
    return df.withColumn(out or f"{col}_code", F.when(code >= 0, code.cast("int")))


def one_hot(df: DataFrame, col: str, categories: list, prefix: str | None = None) -> DataFrame:
    """One 0/1 column per fitted category, none dropped; unseen values give all zeros."""
    prefix = prefix or col
    return df.withColumns({f"{prefix}_{c}": F.when(F.col(col) == F.lit(c), 1).otherwise(0)
                           for c in categories})


def multi_hot_codes(col: str, sep: str = " "):
    """Array of non-empty tokens of a separated code list."""
    return F.array_distinct(F.filter(F.split(F.coalesce(F.col(col), F.lit("")), sep), lambda t: t != ""))
