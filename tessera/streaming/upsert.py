"""Parquet tables that a stream keeps up to date in place."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Streams started from now on keep their state on the executors' disks, not in memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def upsert_partitions(changed: DataFrame, path: str, keys: list[str], partition: str, batch_id: int,
                      newer: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Put the rows of ``changed`` into the table at ``path``, in place of those with equal ``keys``.

    The table is partitioned by ``partition``, a column that ``keys`` determine. Only partitions with
    changed rows are written anew. ``newer(changed, stored)`` may first drop rows that bring nothing new.

    The new partitions are stored apart before the old ones are replaced. A batch that is repeated after a
    stop between the two steps takes them from there, so no row is lost.
    """
    spark = changed.sparkSession
    apart = f"{path}_next/batch={batch_id}"
    if unfinished := path_exists(spark, f"{apart}/_SUCCESS"):
        merged = spark.read.parquet(apart)
    else:
        changed = changed.persist()
        stored = spark.read.parquet(path) if path_exists(spark, path) else None
        if stored is not None and newer:
            changed = newer(changed, stored.where(stored[partition].isin(_values(changed, partition)))).persist()
        touched = _values(changed, partition)
        if not touched:
            return
        merged = changed
        if stored is not None:
            merged = changed.unionByName(stored.where(stored[partition].isin(touched)).join(changed.select(*keys), keys, "left_anti"))
        merged.write.mode("overwrite").parquet(apart)
        changed.unpersist()
        merged = spark.read.parquet(apart)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)
    if not unfinished:  # a folder from an earlier run is left to its owner
        made = spark._jvm.org.apache.hadoop.fs.Path(apart)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def _values(df: DataFrame, partition: str) -> list:
    """The partitions that ``df`` touches: at most as many as the table has."""
    return [r[0] for r in df.select(partition).distinct().collect()]
