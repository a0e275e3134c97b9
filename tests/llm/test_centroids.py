import hashlib
import math

import numpy as np

from tessera.llm.centroids import cluster_report, cluster_vectors
from tests.llm.conftest import rows_of


def plain_clusters(rows, clusters, rounds=3, scale=64):
    """Plain version in Python integers; rows are (vec_id, components)."""
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    points = [[math.floor(scale * x) for x in v] for _, v in rows]
    centroids = points[:clusters]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids)) for p in points]
    for _ in range(rounds):
        member = [k for _, k in assign()]
        centroids = [[sum(x) // member.count(k) for x in zip(*(p for p, m in zip(points, member) if m == k))] if k in member else c
                     for k, c in enumerate(centroids)]
    return [(i, k, d) for (i, _), (d, k) in zip(rows, assign())], centroids


def test_equals_plain_version(spark):
    rng = np.random.default_rng(3)
    for dimensions, n, clusters in ((64, 300, 16), (20, 200, 5), (3, 4, 7)):
        rows = [(int(i) % 290, [float(x) for x in (rng.normal(size=dimensions) + i % 4).astype(np.float32)]) for i in range(n)]
        rows += [(1000 + i, rows[0][1]) for i in range(50)]  # one very common vector
        want, centroids = plain_clusters(rows, clusters)
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
        got, found = cluster_vectors(vectors, clusters, dimensions=dimensions)
        assert found.tolist() == centroids
        assert rows_of(got) == sorted(want, key=str)


def test_unusable_vectors_are_left_out(spark, tmp_path):
    good = [(i, [i / 8 - 1.0] * 64) for i in range(20)]
    bad = [(100, None), (101, [1.0] * 63), (102, [1.0] * 65), (103, [1.0] * 63 + [None]), (104, [math.nan] + [1.0] * 63),
           (105, [math.inf] + [1.0] * 63), (106, []), (107, [1e30] * 64)]
    schema = "vec_id long, embedding array<float>, label int"
    path = str(tmp_path / "embeddings.parquet")
    spark.createDataFrame([(*r, 0) for r in good + bad], schema).write.parquet(path)
    got = cluster_report(spark, str(tmp_path)).collect()
    want, centroids = plain_clusters(good, 16)
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == sorted(want)
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, k, d in want if k == r["cluster"])
        assert r["inertia"] == sum(d for _, _, d in want)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()
    spark.createDataFrame([(*r, 0) for r in bad], schema).write.mode("overwrite").parquet(path)
    assert cluster_report(spark, str(tmp_path)).count() == 0
