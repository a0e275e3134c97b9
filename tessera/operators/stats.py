"""Descriptive statistics as grouped aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import cumulative_sums
from tessera.session import scratch_path


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Store one row (group, x, n) per group and distinct value; ``group`` is a struct, so NULL keys form groups too."""
    path = scratch_path(df.sparkSession, "value-counts")
    df.select(F.struct(*keys).alias("group"), F.col(value).cast("double").alias("x")).where("x IS NOT NULL") \
        .groupBy("group", "x").agg(F.count("*").alias("n")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def quantiles(counts: DataFrame, positions: dict[str, float]) -> DataFrame:
    """Exact quantiles per group of ``value_counts``, linearly interpolated at position p(n-1).

    The value at a position is where the group's running count passes it. So a task holds a range of
    values, never a whole group.
    """
    totals = counts.groupBy("group").agg(F.sum("n").alias("total"))
    running = cumulative_sums(counts, "x", ["n"], partition=["group"]).join(totals, "group")

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("cum_n") > rank) & (F.col("cum_n") - F.col("n") <= rank), F.col("x")))

    ends = []
    for name, p in positions.items():
        place = F.lit(float(p)) * (F.col("total") - 1)
        ends += [at(F.floor(place)).alias(f"{name}_lo"), at(F.ceil(place)).alias(f"{name}_hi"), F.max(place - F.floor(place)).alias(f"{name}_part")]
    return running.groupBy("group").agg(*ends).select("group", *[
        (F.col(f"{n}_lo") + (F.col(f"{n}_hi") - F.col(f"{n}_lo")) * F.col(f"{n}_part")).alias(n) for n in positions])


def distribution_profile(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: n, mean, population std, median, mean absolute deviation from the median,
    quartiles, IQR and box-plot whiskers (the most extreme values inside 1.5 IQR)."""
    counts = value_counts(df, keys, value)
    mean = counts.groupBy("group").agg((F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("mean"))
    middle = quantiles(counts, {"q1": 0.25, "median": 0.5, "q3": 0.75}).join(mean, "group")
    x, n, reach = F.col("x"), F.col("n"), 1.5 * (F.col("q3") - F.col("q1"))
    found = counts.join(middle, "group").groupBy("group", "mean", "median", "q1", "q3").agg(
        F.sum("n").alias("n"), F.sqrt(F.sum(n * (x - F.col("mean")) ** 2) / F.sum(n)).alias("std_pop"),
        (F.sum(n * F.abs(x - F.col("median"))) / F.sum(n)).alias("mad"),
        F.min(F.when(x >= F.col("q1") - reach, x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("q3") + reach, x)).alias("upper_whisker"))
    return found.select("group.*", "n", "mean", "std_pop", "median", "mad", "q1", "q3",
                        (F.col("q3") - F.col("q1")).alias("iqr"), "lower_whisker", "upper_whisker")
