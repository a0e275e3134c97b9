import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions import numeric as N
from tessera.operators import cleaning, linear, models, profile, scaling, selection, udf

# Small made-up rows with NULLs, repeats and a constant column.
ROWS = [(1, 1.0, 2.0, "a", 5.0), (2, 2.0, None, "b", 5.0), (3, 3.0, 6.5, "a", 5.0), (4, None, 8.0, "c", 5.0),
        (5, 10.0, 1.0, "a", 5.0), (5, 10.0, 1.0, "a", 5.0), (6, -4.0, 3.0, None, 5.0)]
SCHEMA = "id long, x double, y double, cat string, k double"


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _pdf():
    return pd.DataFrame(ROWS, columns=["id", "x", "y", "cat", "k"])


def test_profiles_match_pandas(df):
    p = _pdf()
    card = {r["column"]: r["distinct_values"] for r in profile.cardinality(df).collect()}
    assert card == {c: p[c].nunique() for c in p.columns}
    vc = {r["cat"]: (r["count"], r["share"]) for r in profile.value_counts(df, ["cat"], normalize=True).collect()}
    assert vc["a"] == (4, 4 / 6) and None not in vc and list(vc)[0] == "a"
    rc = {r["column"]: r["out_of_range"] for r in profile.range_check(df, ["x", "k"], -5, 6).collect()}
    assert rc == {"x": True, "k": False}
    box = profile.box_stats(df, "x").first()
    q1, med, q3 = np.percentile(p["x"].dropna(), [25, 50, 75])
    assert np.allclose([box["q1"], box["median"], box["q3"]], [q1, med, q3])
    inside = p["x"].dropna()[(p["x"] >= q1 - 1.5 * (q3 - q1)) & (p["x"] <= q3 + 1.5 * (q3 - q1))]
    assert box["upper_whisker"] == inside.max() and box["lower_whisker"] == inside.min()
    hist = profile.histogram(df, "x", bins=4).orderBy("bin").collect()
    want, _ = np.histogram(p["x"].dropna(), bins=4)
    assert [r["count"] for r in hist] == list(want)
    cc = profile.cov_corr(df, "x", "y").first()
    both = p.dropna(subset=["x", "y"])
    assert np.isclose(cc["covariance"], both["x"].cov(both["y"])) and np.isclose(cc["pearson_r"], both["x"].corr(both["y"]))
    assert profile.cov_corr(df, "x", "k").first()["pearson_r"] is None
    mat = {(r["x"], r["y"]): r["r"] for r in profile.corr_matrix(df, ["x", "y"]).collect()}
    assert np.isclose(mat[("y", "x")], both["x"].corr(both["y"])) and np.isclose(mat[("x", "x")], 1.0)


def test_distributions_kde_and_hull(spark, df):
    p = _pdf()
    g = profile.fit_gaussian(df, ["x"]).first()
    assert np.isclose(g["x_mean"], p["x"].mean()) and np.isclose(g["x_std"], p["x"].std(ddof=0))
    lap = profile.fit_laplace(df, ["x"]).first()
    med = p["x"].median()
    assert np.isclose(lap["x_loc"], med) and np.isclose(lap["x_scale"], (p["x"].dropna() - med).abs().mean())
    dens = profile.kde(df, "x", [0.0, 3.0], bandwidth=1.5).orderBy("point").collect()
    xs = p["x"].dropna().to_numpy()
    want = [np.mean(np.exp(-0.5 * ((xs - t) / 1.5) ** 2)) / (1.5 * math.sqrt(2 * math.pi)) for t in (0.0, 3.0)]
    assert np.allclose([r["density"] for r in dens], want)
    rng = np.random.default_rng(0)
    pts = rng.normal(size=(2000, 2))
    frame = spark.createDataFrame([(float(a), float(b)) for a, b in pts], "x double, y double").repartition(12)
    hull = {(r["x"], r["y"]) for r in profile.convex_hull(frame, "x", "y", fan_in=3).collect()}
    want = {tuple(v) for v in profile._hull(pts)}
    assert hull == want
    box = profile.extent(frame, "x", "y").first()
    assert np.isclose(box["box_area"], np.ptp(pts[:, 0]) * np.ptp(pts[:, 1]))


def test_scalers_polynomials_vectors_and_matrices(spark, df):
    p = _pdf()
    s = [r["x"] for r in scaling.standard_scale(df, ["x", "k"]).collect() if r["x"] is not None]
    z = (p["x"] - p["x"].mean()) / p["x"].std(ddof=0)
    assert np.allclose(sorted(s), sorted(z.dropna()))
    assert {r["k"] for r in scaling.standard_scale(df, ["k"]).collect()} == {0.0}
    mm = scaling.minmax_scale(df, ["x", "k"], -1, 1).agg(F.min("x"), F.max("x"), F.min("k"), F.max("k")).first()
    assert tuple(mm) == (-1.0, 1.0, -1.0, -1.0)
    poly = scaling.polynomial_features(df.select("id", "x", "y", "k", F.col("x").alias("w")), ["x", "y", "k", "w"], 3)
    assert len(poly.columns) - 1 == 34 and "x^2 y" in poly.columns
    v = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0, 6.0]), ([], []), ([1.0], [1.0, 2.0])], "a array<double>, b array<double>")
    got = v.select(scaling.vector_dot(F.col("a"), F.col("b")).alias("d"), scaling.cross3(F.col("a"), F.col("b")).alias("c"),
                   scaling.lp_norm(F.col("a"), 3).alias("n")).collect()
    assert got[0]["d"] == 32.0 and list(got[0]["c"]) == [-3.0, 6.0, -3.0] and np.isclose(got[0]["n"], 36 ** (1 / 3))
    assert got[1]["d"] is None and got[2]["d"] is None and got[1]["n"] is None
    a = np.arange(6, dtype=float).reshape(2, 3)
    b = np.arange(12, dtype=float).reshape(3, 4) - 3
    coo = lambda m: spark.createDataFrame([(i, j, float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])],
                                          "i int, j int, v double")
    prod = {(r["i"], r["j"]): r["v"] for r in scaling.matmul(coo(a), coo(b)).collect()}
    assert all(np.isclose(prod[(i, j)], (a @ b)[i, j]) for i in range(2) for j in range(4))
    g = {(r["i"], r["j"]): r["v"] for r in scaling.gram(coo(a)).collect()}
    assert all(np.isclose(g[(i, j)], (a.T @ a)[i, j]) for i in range(3) for j in range(3))
    with pytest.raises(ValueError):
        scaling.matmul(coo(b), coo(a))
    with pytest.raises(ValueError):
        scaling.matmul(coo(a), coo(np.ones((5, 4))))


def test_null_keys_are_groups_like_others(spark):
    rows = [(i, None if i % 4 == 0 else i % 4, float(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, cls int, x double")
    assert profile.fit_laplace(df, ["x"], ["cls"]).count() == 4
    assert selection.assign_folds(df, ["id"], 5, stratify="cls").count() == 100


def test_white_space_of_any_kind_is_trimmed(spark):
    df = spark.createDataFrame([("\t5",), (" 6\n",), ("M\t",)], "raw string")
    assert [r[0] for r in df.select(N.convert_numeric("raw")).collect()] == [5.0, 6.0, None]


def test_cleaning(df):
    p = _pdf()
    assert cleaning.fill_missing(df).filter(F.col("x").isNull() | F.col("y").isNull()).count() == 0
    imp = cleaning.impute(df, {"x": "mean", "y": "median"}).filter("id = 4 or id = 2").orderBy("id").collect()
    assert np.isclose(imp[1]["x"], p["x"].mean()) and np.isclose(imp[0]["y"], p["y"].median())
    flags = df.select("id", (F.col("x") > 9).cast("int").alias("rare"), (F.col("x") > 0).cast("int").alias("common"))
    assert cleaning.remove_rare_flags(flags, ["rare", "common"], 0.4).columns == ["id", "common"]
    assert set(cleaning.remove_rare_flags(flags, ["rare", "common"], 0.3).columns) == {"id", "rare", "common"}
    xs = p["x"].dropna()
    m, sd = xs.mean(), xs.std()
    out = cleaning.outliers_z_score(df, "x", 0.5, 0.5)
    want = {i for i, x in zip(p["id"], p["x"]) if pd.notna(x) and (x < m - 0.5 * sd or x > m + 0.5 * sd)}
    assert {r["id"] for r in out.filter("is_outlier").collect()} == want
    assert cleaning.outliers_z_score(df, "x", 0.5, 0.5, action="drop").count() == len(ROWS) - len(
        [x for x in p["x"] if pd.notna(x) and (x < m - 0.5 * sd or x > m + 0.5 * sd)])


def test_splits_sets_and_sorts(spark, df):
    big = spark.range(3000).select(F.col("id"), F.when(F.col("id") % 10 < 7, "hot").otherwise(
        F.concat(F.lit("c"), (F.col("id") % 3).cast("string"))).alias("cls"))
    split = selection.train_test_split(big, ["id"], 20, stratify="cls")
    shares = {r["cls"]: (r["t"], r["n"]) for r in split.groupBy("cls").agg(
        F.count_if(F.col("split") == "test").alias("t"), F.count("*").alias("n")).collect()}
    assert all(t == round(n * 0.2) for t, n in shares.values())
    assert split.collect() == selection.train_test_split(big, ["id"], 20, stratify="cls").collect()
    folds = selection.assign_folds(big, ["id"], 5, stratify="cls")
    sizes = folds.groupBy("cls", "fold").count().collect()
    by_cls = {}
    for r in sizes:
        by_cls.setdefault(r["cls"], []).append(r["count"])
    assert all(len(v) == 5 and max(v) - min(v) <= 1 for v in by_cls.values())
    grouped = selection.train_test_split(big, ["id"], 30, group="cls")
    assert grouped.groupBy("cls").agg(F.count_distinct("split").alias("s")).filter("s > 1").count() == 0
    assert selection.duplicate_count(df) == 1 and selection.duplicate_count(df, ["cat"]) == 3
    assert [r["id"] for r in selection.slice_rows(df, ["id"], 2, 3).collect()] == [3, 4, 5]
    assert [r["id"] for r in selection.top_k(df, "x", 2, ["id"]).collect()] == [5, 5]
    st = selection.stack([df.select("id"), df.select("id", "cat")])
    assert st.count() == 14 and st.filter("cat is null").count() == 8
    assert selection.common_rows(df.select("cat"), spark.createDataFrame([("a",), ("z",)], "cat string")).count() == 1
    assert selection.union_distinct(df.select("cat"), df.select("cat")).count() == 4
    ordered = selection.sort_rows(df, [("cat", True), ("x", False)]).collect()
    assert ordered[-1]["cat"] is None and ordered[0]["x"] == 10.0


def test_score_functions(spark):
    d = spark.createDataFrame([([1.0, 3.0, 2.0], -800.0), ([], 0.0)], "a array<double>, z double")
    r = d.select(N.softmax(F.col("a")).alias("s"), N.logsumexp(F.col("a")).alias("l"), N.argmax(F.col("a")).alias("m"),
                 N.sigmoid(F.col("z")).alias("g")).collect()
    e = np.exp([1.0, 3.0, 2.0])
    assert np.allclose(r[0]["s"], e / e.sum()) and np.isclose(r[0]["l"], np.log(e.sum())) and r[0]["m"] == 1
    assert r[0]["g"] == 0.0 and r[1]["l"] is None and r[1]["m"] is None and r[1]["g"] == 0.5


def test_model_builders_and_udfs(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 2))
    y = ((x[:, 0] + 0.5 * x[:, 1]) > 0).astype(float)
    data = spark.createDataFrame([(i, float(a), float(b), float(c)) for i, ((a, b), c) in enumerate(zip(x, y))],
                                 "id long, a double, b double, label double")
    for pipe in (models.logistic_regression(["a", "b"]), models.linear_svm(["a", "b"], 400),
                 models.multiclass_logistic(["a", "b"], strategy="ovr"),
                 models.random_forest(["a", "b"], n_trees=10), models.boosted_trees(["a", "b"], n=10),
                 models.mlp_classifier(["a", "b"], 2, (8,))):
        acc = pipe.fit(data).transform(data).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        assert acc > 0.85
    emb = data.select(F.col("id").alias("vec_id"), F.array("a", "b").alias("embedding"), F.col("a").alias("target"))
    train, test = emb.filter("vec_id % 4 <> 0"), emb.filter("vec_id % 4 = 0")
    got = {r["vec_id"]: r["prediction"] for r in models.knn_regress(train, test, 3).collect()}
    tr = np.array([(r["vec_id"], r["embedding"][0], r["embedding"][1], r["target"]) for r in train.collect()])
    for r in test.limit(20).collect():
        d = np.hypot(tr[:, 1] - r["embedding"][0], tr[:, 2] - r["embedding"][1])
        idx = np.lexsort((tr[:, 0], d))[:3]
        assert np.isclose(got[r["vec_id"]], tr[idx, 3].mean())
    sq = udf.map_column(data, "a", lambda s: s * s, "double", "a2").select("a", "a2").collect()
    assert all(np.isclose(r["a"] ** 2, r["a2"]) for r in sq)
    red = {r["label"]: r["value"] for r in udf.group_reduce(data, ["label"], "a", np.max, salt_buckets=7).collect()}
    assert np.isclose(red[1.0], x[y == 1, 0].max()) and np.isclose(red[0.0], x[y == 0, 0].max())

    def cumsum(pdf):
        return pd.DataFrame({"label": pdf["label"], "id": pdf["id"], "run": pdf["a"].cumsum()})

    runs = udf.group_apply(data, ["label"], ["id"], cumsum, "label double, id long, run double").collect()
    last = {r["label"]: r["run"] for r in runs if r["id"] == max(q["id"] for q in runs if q["label"] == r["label"])}
    assert np.isclose(last[1.0], x[y == 1, 0].sum())


def test_coordinate_descent_reaches_least_squares(spark):
    df = spark.range(300).selectExpr("double(id % 7) AS a", "double(id * 13 % 11) AS b").selectExpr("*", "2 * a - 3 * b + 5 + sin(a * b) AS y")
    stats = linear.gram_statistics(df, ["a", "b"], "y")
    assert np.allclose(linear.coordinate_descent(stats, 500), linear.ols(stats), atol=1e-8)


def test_unit_norm_columns(spark):
    df = scaling.unit_norm_columns(spark.createDataFrame([(3.0, 0.0), (4.0, 0.0)], "x double, z double"), ["x", "z"])
    assert np.allclose([tuple(r) for r in df.select("x", "z", "intercept").collect()], [(0.6, 0.0, 0.5 ** 0.5), (0.8, 0.0, 0.5 ** 0.5)])


def test_decision_tree_learns_a_rule(spark):
    df = spark.range(500).selectExpr("double(id % 20) AS a", "double(id % 9) AS b").selectExpr("*", "double(a > 12 AND b < 4) AS label", "a + 100 * int(b > 6) AS value")
    assert models.decision_tree(["a", "b"]).fit(df).transform(df).where("prediction <> label").count() == 0
    fitted = models.decision_tree(["a", "b"], label="value", task="regression").fit(df).transform(df)
    assert fitted.selectExpr("avg(pow(prediction - value, 2))").first()[0] < 2


def test_top_correlates_go_by_magnitude(spark):
    df = spark.range(200).selectExpr("double(id) AS x", "double(-id + id % 5) AS near", "double(id % 13) AS far", "1.0D AS flat")
    found = profile.top_correlates(profile.corr_matrix(df, ["x", "near", "far", "flat"]), "x", 5)
    assert [r["y"] for r in found.collect()] == ["near", "far"]
