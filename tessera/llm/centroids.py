"""Exact k-means whose vectors are split by dimension.

Vectors become integers and are stored as tiles: a group of vectors by a block of dimensions. In each
round, a task computes squared distances between its tile and the centroids' slice of the same
dimensions. Distances of a group's tiles are added up, the nearest centroid is taken, and the answer
goes back to the tiles, where every block sums up its own dimensions for the next centroids. All
numbers are integers, so results don't depend on the order of additions. Only the centroids pass
through the driver: their size is set by ``clusters`` and the number of dimensions.

Vectors of another length, or with a null, infinite or undefined component, are left out; so are those
with a component beyond ``LARGEST``, since squared distances would no longer fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import read_table

DIMENSIONS, CLUSTERS, ROUNDS, SCALE = 64, 16, 3, 64
#: Dimensions in a block and vectors in a group; a tile of this size takes at most 128 KB.
BLOCK, GROUP = 16, 1024
LARGEST = float(1 << 20)

_PARTIAL = "group long, ids array<long>, width int, distances binary"


def _usable(vector: Column, dimensions: int) -> Column:
    return (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) <= LARGEST), F.lit(False)))


def _packed(values: np.ndarray, kind: str) -> tuple[int, bytes]:
    """Integers at the smallest width that holds them all; ``kind`` is i (signed) or u."""
    width = next(w for w in (1, 2, 4, 8) if not values.size or (
        np.iinfo(f"{kind}{w}").min <= values.min() and values.max() <= np.iinfo(f"{kind}{w}").max))
    return width, values.astype(f"<{kind}{width}").tobytes()


def _unpacked(data: bytes, kind: str, width: int, columns: int) -> np.ndarray:
    return np.frombuffer(data, f"<{kind}{width}").astype(np.int64).reshape(-1, columns)


def _tile_rows(dimensions: int, scale: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in (batch.slice(i, GROUP) for i in range(0, batch.num_rows, GROUP)):
                x = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                x = np.floor(x * scale).astype(np.int64).reshape(-1, dimensions)
                tiles = [_packed(x[:, a:a + BLOCK], "i") for a in range(0, dimensions, BLOCK)]
                n = len(tiles)
                yield pa.record_batch({
                    "group": pa.array([group] * n, pa.int64()), "block": pa.array(range(n), pa.int32()),
                    "ids": pa.array([part.column(0).to_pylist()] + [None] * (n - 1), pa.list_(pa.int64())),
                    "width": pa.array([w for w, _ in tiles], pa.int32()), "tile": pa.array([t for _, t in tiles], pa.binary())})
                group += 1
    return run


def _partial_distances(centroids: np.ndarray) -> Callable:
    """Squared distances of each tile's vectors to all centroids, over the tile's dimensions alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, block, ids, width, tile in zip(*(c.to_pylist() for c in batch.columns)):
                own = centroids[:, block * BLOCK:(block + 1) * BLOCK]
                x = _unpacked(tile, "i", width, own.shape[1])
                width, data = _packed((x * x).sum(1)[:, None] - 2 * x @ own.T + (own * own).sum(1), "u")
                yield pa.RecordBatch.from_arrays([pa.array([group], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                                                  pa.array([width], pa.int32()), pa.array([data], pa.binary())],
                                                 names=["group", "ids", "width", "distances"])
    return run


def _nearest(partial: pa.Table, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (ties: the smaller number) and its distance, from a group's tiles."""
    total = sum(_unpacked(d, "u", w, clusters) for w, d in zip(partial["width"].to_pylist(), partial["distances"].to_pylist()))
    label = total.argmin(1)
    return label, total[np.arange(len(total)), label]


def _slice_sums(clusters: int) -> Callable:
    """Sums per cluster of the dimensions that each tile holds, added up over a task's tiles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, width, tile, labels in zip(*(c.to_pylist() for c in batch.columns)):
                label = np.frombuffer(labels, "<i4")
                x = _unpacked(tile, "i", width, len(tile) // width // len(label))
                if block not in sums:
                    sums[block], counts[block] = np.zeros((clusters, x.shape[1]), np.int64), np.zeros(clusters, np.int64)
                np.add.at(sums[block], label, x)
                counts[block] += np.bincount(label, minlength=clusters)
        for block, table in sums.items():
            cluster, dimension = np.divmod(np.arange(table.size), table.shape[1])
            yield pa.record_batch({"dimension": pa.array(block * BLOCK + dimension, pa.int32()),
                                   "cluster": pa.array(cluster, pa.int32()), "total": pa.array(table.ravel()),
                                   "n": pa.array(counts[block][cluster])})
    return run


def first_centroids(vectors: DataFrame, clusters: int, scale: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order (equal ids: by their components)."""
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(order, "embedding").limit(clusters).collect()
    return np.floor(np.array([r["embedding"] for r in rows], np.float64) * scale).astype(np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and squared distance of each usable row of ``vectors``, and the final centroids.

    Components are multiplied by ``scale`` and rounded down. An empty cluster keeps its centroid. With
    fewer vectors than ``clusters`` there are as many clusters as vectors.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "embedding").where(_usable(F.col("embedding"), dimensions))
    centroids = first_centroids(usable, clusters, scale)
    clusters = len(centroids)
    if not clusters:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids.reshape(0, dimensions)
    path = scratch_path(spark, "vector-tiles")
    usable.mapInArrow(_tile_rows(dimensions, scale), "group long, block int, ids array<long>, width int, tile binary").write.parquet(path)
    tiles = spark.read.parquet(path)

    def labels(partial: pa.Table) -> pa.Table:
        label, _ = _nearest(partial, clusters)
        return pa.table({"group": partial["group"][:1], "labels": pa.array([label.astype("<i4").tobytes()], pa.binary())})

    def members(partial: pa.Table) -> pa.Table:
        label, distance = _nearest(partial, clusters)
        ids = next(i for i in partial["ids"].to_pylist() if i is not None)
        return pa.table({"vec_id": pa.array(ids, pa.int64()), "cluster": pa.array(label, pa.int32()), "distance": pa.array(distance)})

    without_ids = F.lit(None).cast("array<long>").alias("ids")
    for _ in range(rounds):
        nearest = tiles.select("group", "block", without_ids, "width", "tile") \
            .mapInArrow(_partial_distances(centroids), _PARTIAL).groupBy("group").applyInArrow(labels, "group long, labels binary")
        sums = tiles.join(nearest, "group").select("block", "width", "tile", "labels") \
            .mapInArrow(_slice_sums(clusters), "dimension int, cluster int, total long, n long") \
            .groupBy("dimension", "cluster").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
        for r in sums.selectExpr("dimension", "cluster", "(total - pmod(total, n)) div n AS mean").collect():
            centroids[r["cluster"], r["dimension"]] = r["mean"]
    found = tiles.select("group", "block", "ids", "width", "tile").mapInArrow(_partial_distances(centroids.copy()), _PARTIAL)
    return found.groupBy("group").applyInArrow(members, "vec_id long, cluster int, distance long"), centroids


def cluster_report(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of the cluster and of all, and a digest of its centroid."""
    members, centroids = cluster_vectors(read_table(spark, root, "embeddings"))
    path = scratch_path(spark, "cluster-members")
    members.write.parquet(path)
    members = spark.read.parquet(path)
    names = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, components string")
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    per_cluster = names.join(inertia, "cluster").select(
        "cluster", "cluster_inertia", inertia.agg(F.sum("cluster_inertia")).scalar().alias("inertia"),
        F.sha2("components", 256).alias("centroid_sha256"))
    return members.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
