"""Which customers will buy again within 60 days.

A customer is described by their profile and by their purchases up to a cut. The model learns from
what customers of the training side did in the 60 days after it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_dmy
from tessera.functions.numeric import md5_bucket
from tessera.session import scratch_path
from tessera.sources.tables import read_table

HORIZON_DAYS = 60
RECENT_DAYS = (30, 90, 180)
TEST_SHARE = 20
FEATURES = ["log_orders", *[f"log_orders_{d}" for d in RECENT_DAYS], "log_recency", "log_known", "log_pace", "mean_price", "online_share",
            "valuation", "owns_car", "age", "no_age"]


def buyer_features(purchases: DataFrame, shoppers: DataFrame, cut: dt.date) -> DataFrame:
    """customer_id and ``FEATURES`` of every registered customer with a purchase up to ``cut``; later ones are ignored.

    ``purchases`` has the column ``day``. The profile of a customer id that is registered twice is taken once.
    """
    ago = F.date_diff(F.lit(cut), "day")
    history = purchases.where(ago >= 0).groupBy("customer_id").agg(
        F.count("*").alias("orders"), *[F.count_if(ago < d).alias(f"orders_{d}") for d in RECENT_DAYS],
        F.min(ago).alias("recency"), F.max(ago).alias("known"), F.avg("list_price").alias("price"),
        F.avg((F.col("online_order") == "True").cast("double")).alias("online"))
    age = F.date_diff(F.lit(cut), F.try_to_date("dob", "yyyy-MM-dd")) / 365.25
    profiles = shoppers.select("customer_id", "property_valuation", "owns_car", F.when(age.between(0, 110), age).alias("years")).dropDuplicates(["customer_id"])
    filled = lambda column, value: F.coalesce(column, F.lit(value)).cast("double")
    return history.join(profiles, "customer_id").select(
        "customer_id", F.log1p("orders").alias("log_orders"), *[F.log1p(f"orders_{d}").alias(f"log_orders_{d}") for d in RECENT_DAYS],
        F.log1p("recency").alias("log_recency"), F.log1p("known").alias("log_known"),
        F.log(F.col("orders") / (F.col("known") + 30)).alias("log_pace"), filled(F.col("price"), 0.0).alias("mean_price"),
        filled(F.col("online"), 0.5).alias("online_share"), filled(F.col("property_valuation"), 6.0).alias("valuation"),
        filled((F.col("owns_car") == "Yes").cast("int"), 0.0).alias("owns_car"), filled(F.col("years"), 40.0).alias("age"),
        F.col("years").isNull().cast("double").alias("no_age"))


def repeat_purchase_model_df(purchases: DataFrame, shoppers: DataFrame, out: str) -> DataFrame:
    """Probability that each test customer buys again within 60 days of the cut, and whether they did.

    The cut lies 60 days before the latest purchase. ``<out>/model`` is the fitted model, ``<out>/predictions``
    the result, and ``<out>/upcoming`` scores every registered buyer for the 60 days after the latest purchase.
    """
    spark = purchases.sparkSession
    schema = "customer_id long, probability double, label int"
    dated = purchases.withColumn("day", parse_dmy("transaction_date")).where("day IS NOT NULL")
    latest = dated.agg(F.max("day")).first()[0]
    if latest is None:
        return spark.createDataFrame([], schema)
    cut = latest - dt.timedelta(HORIZON_DAYS)
    returned = dated.where(F.col("day") > F.lit(cut)).select("customer_id", F.lit(1).alias("label")).distinct()
    rows = buyer_features(dated, shoppers, cut).join(returned, "customer_id", "left").fillna(0, ["label"]) \
        .withColumn("is_test", md5_bucket("customer_id") % 100 < TEST_SHARE)
    path = os.path.join(out, "customers")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    train, test = rows.where("NOT is_test"), rows.where("is_test")
    if train.isEmpty():
        return test.select("customer_id", F.lit(0.5).alias("probability"), "label")
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.001)]
    Pipeline(stages=steps).fit(train).write().save(os.path.join(out, "model"))
    model = PipelineModel.load(os.path.join(out, "model"))
    chance = vector_to_array("probability")[1].alias("probability")
    model.transform(buyer_features(dated, shoppers, latest)).select("customer_id", chance).write.parquet(os.path.join(out, "upcoming"))
    model.transform(test).select("customer_id", chance, "label").write.parquet(os.path.join(out, "predictions"))
    return spark.read.parquet(os.path.join(out, "predictions"))


def repeat_purchase_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return repeat_purchase_model_df(read_table(spark, root, "purchases"), read_table(spark, root, "shoppers"),
                                    out or scratch_path(spark, "repeat-purchase"))
