"""Retail analytics over customers (``shoppers``) and transactions (``purchases``).

Every job is a function of DataFrames plus a thin ``(spark, root)`` wrapper that
reads the raw tables.  Money is summed as ``decimal`` so that equality with a
maximum or minimum is exact.  Each job's reference SQL (DuckDB dialect, over
views named like the tables) sits beside it and is used by the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import parse_dmy
from tessera.operators.encoding import fit_categories
from tessera.operators.profile import box_stats
from tessera.session import scratch_path
from tessera.sources.tables import SCHEMAS, read_table

MONEY = "decimal(10,2)"
TOTAL = "decimal(18,2)"

# Customer columns returned by the customer-list jobs.
NAME_COLUMNS = ["customer_id", "first_name", "last_name"]


def _money(col: str):
    return F.col(col).cast(MONEY)


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# --------------------------------------------------------------------------- filters


def brands_above_cost_df(purchases: DataFrame, min_cost: float = 1500.0) -> DataFrame:
    return purchases.filter(F.col("standard_cost") > min_cost).select("brand").distinct()


def brands_above_cost(spark: SparkSession, root: str) -> DataFrame:
    return brands_above_cost_df(read_table(spark, root, "purchases"))


BRANDS_ABOVE_COST_SQL = """
SELECT DISTINCT brand FROM purchases WHERE standard_cost > 1500
"""


def approved_in_period_df(purchases: DataFrame, lo: str = "2017-04-01",
                          hi: str = "2017-04-09", status: str = "Approved") -> DataFrame:
    d = parse_dmy("transaction_date")
    return purchases.filter((F.col("order_status") == status)
                            & d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def approved_in_period(spark: SparkSession, root: str) -> DataFrame:
    return approved_in_period_df(read_table(spark, root, "purchases"))


APPROVED_IN_PERIOD_SQL = """
SELECT * FROM purchases
WHERE order_status = 'Approved'
  AND try_strptime(transaction_date, '%d.%m.%Y')::DATE BETWEEN DATE '2017-04-01' AND DATE '2017-04-09'
"""


def titles_with_prefix_df(shoppers: DataFrame, industries=("IT", "Financial Services"),
                          prefix: str = "Senior") -> DataFrame:
    return (shoppers
            .filter(F.col("job_industry_category").isin(*industries)
                    & F.col("job_title").startswith(prefix))
            .select("job_title").distinct())


def titles_with_prefix(spark: SparkSession, root: str) -> DataFrame:
    return titles_with_prefix_df(read_table(spark, root, "shoppers"))


TITLES_WITH_PREFIX_SQL = """
SELECT DISTINCT job_title FROM shoppers
WHERE job_industry_category IN ('IT', 'Financial Services') AND job_title LIKE 'Senior%'
"""

# --------------------------------------------------------------------------- joins


def brands_bought_by_industry_df(purchases: DataFrame, shoppers: DataFrame,
                                 industry: str = "Financial Services") -> DataFrame:
    segment = shoppers.filter(F.col("job_industry_category") == industry).select("customer_id")
    return purchases.join(segment, "customer_id", "left_semi").select("brand").distinct()


def brands_bought_by_industry(spark: SparkSession, root: str) -> DataFrame:
    purchases, shoppers = _tables(spark, root, "purchases", "shoppers")
    return brands_bought_by_industry_df(purchases, shoppers)


BRANDS_BOUGHT_BY_INDUSTRY_SQL = """
SELECT DISTINCT p.brand FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
WHERE s.job_industry_category = 'Financial Services'
"""

# The three brands of the online-buyers report.
ONLINE_BUYER_BRANDS = ["Velora Bikes", "Tundra Cycles", "Orvik Frames"]


def online_buyers_df(purchases: DataFrame, shoppers: DataFrame,
                     brands=tuple(ONLINE_BUYER_BRANDS), n: int = 10) -> DataFrame:
    buyers = purchases.filter((F.col("online_order") == "True") & F.col("brand").isin(*brands))
    return (shoppers.join(buyers.select("customer_id"), "customer_id", "left_semi")
            .select(*NAME_COLUMNS).orderBy("customer_id").limit(n))


def online_buyers_of_brands(spark: SparkSession, root: str) -> DataFrame:
    purchases, shoppers = _tables(spark, root, "purchases", "shoppers")
    return online_buyers_df(purchases, shoppers)


ONLINE_BUYERS_OF_BRANDS_SQL = """
SELECT s.customer_id, s.first_name, s.last_name FROM shoppers s
WHERE EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = s.customer_id
              AND p.online_order = 'True'
              AND p.brand IN ('Velora Bikes', 'Tundra Cycles', 'Orvik Frames'))
ORDER BY s.customer_id LIMIT 10
"""


def customers_without_transactions_df(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    return shoppers.join(purchases.select("customer_id"), "customer_id", "left_anti").select(*NAME_COLUMNS)


def customers_without_transactions(spark: SparkSession, root: str) -> DataFrame:
    shoppers, purchases = _tables(spark, root, "shoppers", "purchases")
    return customers_without_transactions_df(shoppers, purchases)


CUSTOMERS_WITHOUT_TRANSACTIONS_SQL = """
SELECT s.customer_id, s.first_name, s.last_name
FROM shoppers s LEFT JOIN purchases p ON s.customer_id = p.customer_id
WHERE p.customer_id IS NULL
"""


def buyers_at_max_cost_df(shoppers: DataFrame, purchases: DataFrame, industry: str = "IT") -> DataFrame:
    cost = purchases.select("customer_id", _money("standard_cost").alias("cost"))
    # A global aggregate yields exactly one row, so joining on it is a broadcast of one row.
    top = cost.agg(F.max("cost").alias("cost"))
    at_max = cost.join(top, "cost").select("customer_id")
    return (shoppers.filter(F.col("job_industry_category") == industry)
            .join(at_max, "customer_id", "left_semi").select(*NAME_COLUMNS))


def buyers_at_max_cost(spark: SparkSession, root: str) -> DataFrame:
    shoppers, purchases = _tables(spark, root, "shoppers", "purchases")
    return buyers_at_max_cost_df(shoppers, purchases)


BUYERS_AT_MAX_COST_SQL = """
SELECT s.customer_id, s.first_name, s.last_name FROM shoppers s
WHERE s.job_industry_category = 'IT'
  AND EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = s.customer_id
              AND p.standard_cost::DECIMAL(10,2) =
                  (SELECT max(standard_cost::DECIMAL(10,2)) FROM purchases))
"""


def active_in_period_df(shoppers: DataFrame, purchases: DataFrame,
                        industries=("IT", "Health"), lo: str = "2017-07-07",
                        hi: str = "2017-07-17") -> DataFrame:
    active = approved_in_period_df(purchases, lo, hi).select("customer_id")
    return (shoppers.filter(F.col("job_industry_category").isin(*industries))
            .join(active, "customer_id", "left_semi").select(*NAME_COLUMNS))


def active_in_period(spark: SparkSession, root: str) -> DataFrame:
    shoppers, purchases = _tables(spark, root, "shoppers", "purchases")
    return active_in_period_df(shoppers, purchases)


ACTIVE_IN_PERIOD_SQL = """
SELECT s.customer_id, s.first_name, s.last_name FROM shoppers s
WHERE s.job_industry_category IN ('IT', 'Health')
  AND EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = s.customer_id
              AND p.order_status = 'Approved'
              AND try_strptime(p.transaction_date, '%d.%m.%Y')::DATE
                  BETWEEN DATE '2017-07-07' AND DATE '2017-07-17')
"""

# --------------------------------------------------------------------------- aggregates


def customers_by_industry_df(shoppers: DataFrame) -> DataFrame:
    return (shoppers.groupBy("job_industry_category").agg(F.count("*").alias("customer_count"))
            .orderBy(F.desc("customer_count")))


def customers_by_industry(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_industry_df(read_table(spark, root, "shoppers"))


CUSTOMERS_BY_INDUSTRY_SQL = """
SELECT job_industry_category, count(*) AS customer_count FROM shoppers
GROUP BY job_industry_category ORDER BY customer_count DESC
"""


def monthly_revenue_by_industry_df(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    tx = purchases.select("customer_id", F.month(parse_dmy("transaction_date")).alias("transaction_month"),
                          _money("list_price").alias("price"))
    return (tx.join(shoppers.select("customer_id", "job_industry_category"), "customer_id")
            .groupBy("transaction_month", "job_industry_category")
            .agg(F.sum("price").cast(TOTAL).alias("total_transaction")))


def monthly_revenue_by_industry(spark: SparkSession, root: str) -> DataFrame:
    purchases, shoppers = _tables(spark, root, "purchases", "shoppers")
    return monthly_revenue_by_industry_df(purchases, shoppers)


MONTHLY_REVENUE_BY_INDUSTRY_SQL = """
SELECT month(try_strptime(p.transaction_date, '%d.%m.%Y'))::INTEGER AS transaction_month,
       s.job_industry_category,
       sum(p.list_price::DECIMAL(10,2))::DECIMAL(18,2) AS total_transaction
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY 1, 2
"""


def online_orders_by_brand_df(purchases: DataFrame, shoppers: DataFrame, industry: str = "IT") -> DataFrame:
    segment = shoppers.filter(F.col("job_industry_category") == industry).select("customer_id")
    return (purchases.filter((F.col("order_status") == "Approved") & (F.col("online_order") == "True"))
            .join(segment, "customer_id", "left_semi")
            .groupBy("brand").agg(F.count("*").alias("online_order_count")))


def online_orders_by_brand(spark: SparkSession, root: str) -> DataFrame:
    purchases, shoppers = _tables(spark, root, "purchases", "shoppers")
    return online_orders_by_brand_df(purchases, shoppers)


ONLINE_ORDERS_BY_BRAND_SQL = """
SELECT p.brand, count(*) AS online_order_count
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
WHERE p.order_status = 'Approved' AND p.online_order = 'True' AND s.job_industry_category = 'IT'
GROUP BY p.brand
"""


def customer_totals_df(purchases: DataFrame) -> DataFrame:
    price = _money("list_price")
    return (purchases.groupBy("customer_id")
            .agg(F.sum(price).cast(TOTAL).alias("total_sum"), F.max(price).alias("max_price"),
                 F.min(price).alias("min_price"), F.count("*").alias("transaction_count"))
            .orderBy(F.desc("total_sum"), F.desc("transaction_count")))


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    return customer_totals_df(read_table(spark, root, "purchases"))


CUSTOMER_TOTALS_SQL = """
SELECT customer_id,
       sum(list_price::DECIMAL(10,2))::DECIMAL(18,2) AS total_sum,
       max(list_price::DECIMAL(10,2)) AS max_price,
       min(list_price::DECIMAL(10,2)) AS min_price,
       count(*) AS transaction_count
FROM purchases GROUP BY customer_id ORDER BY total_sum DESC, transaction_count DESC
"""


def extreme_spenders_df(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    totals = (purchases.groupBy("customer_id")
              .agg(F.sum(_money("list_price")).cast(TOTAL).alias("total_sum"))
              .filter(F.col("total_sum").isNotNull()))
    # One-row global aggregate, unpivoted to two rows: always a bounded broadcast side.
    bounds = (totals.agg(F.min("total_sum").alias("min"), F.max("total_sum").alias("max"))
              .select(F.explode(F.array(
                  F.struct(F.lit("min").alias("which"), F.col("min").alias("total_sum")),
                  F.struct(F.lit("max").alias("which"), F.col("max").alias("total_sum")))).alias("b"))
              .select("b.*"))
    return (totals.join(bounds, "total_sum")
            .join(shoppers.select(*NAME_COLUMNS), "customer_id")
            .select("which", *NAME_COLUMNS, "total_sum"))


def extreme_spenders(spark: SparkSession, root: str) -> DataFrame:
    purchases, shoppers = _tables(spark, root, "purchases", "shoppers")
    return extreme_spenders_df(purchases, shoppers)


EXTREME_SPENDERS_SQL = """
WITH t AS (
  SELECT customer_id, sum(list_price::DECIMAL(10,2))::DECIMAL(18,2) AS total_sum
  FROM purchases GROUP BY customer_id HAVING sum(list_price) IS NOT NULL)
SELECT 'min' AS which, s.customer_id, s.first_name, s.last_name, t.total_sum
FROM t JOIN shoppers s ON s.customer_id = t.customer_id
WHERE t.total_sum = (SELECT min(total_sum) FROM t)
UNION ALL
SELECT 'max' AS which, s.customer_id, s.first_name, s.last_name, t.total_sum
FROM t JOIN shoppers s ON s.customer_id = t.customer_id
WHERE t.total_sum = (SELECT max(total_sum) FROM t)
"""

# --------------------------------------------------------------------------- per-customer order


def first_transactions_df(purchases: DataFrame) -> DataFrame:
    """Earliest row per customer as a partial aggregate (``min`` of an ordered struct).

    A grouped ``min`` combines map-side, so a customer holding a large share of all
    rows costs one partial record per task instead of one hot window partition.
    """
    d = parse_dmy("transaction_date")
    first = F.min(F.struct(d.isNull().alias("no_date"), d.alias("transaction_date"),
                           F.col("transaction_id"), F.col("product_id"), F.col("list_price")))
    return (purchases.groupBy("customer_id").agg(first.alias("f"))
            .select("customer_id", "f.transaction_id", "f.transaction_date", "f.product_id",
                    "f.list_price"))


def first_transactions(spark: SparkSession, root: str) -> DataFrame:
    return first_transactions_df(read_table(spark, root, "purchases"))


FIRST_TRANSACTIONS_SQL = """
SELECT customer_id, transaction_id, d AS transaction_date, product_id, list_price FROM (
  SELECT customer_id, transaction_id, product_id, list_price,
         try_strptime(transaction_date, '%d.%m.%Y')::DATE AS d,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY try_strptime(transaction_date, '%d.%m.%Y') ASC NULLS LAST,
                                     transaction_id) AS rn
  FROM purchases) WHERE rn = 1
"""


def customer_max_gaps(purchases: DataFrame) -> DataFrame:
    """Largest number of days between consecutive transactions of each customer.

    Transactions are first reduced to distinct (customer, day) pairs, so the window
    that follows holds at most one row per calendar day of a customer, however many
    transactions that customer has.  Two transactions on one day give a gap of 0.
    """
    days = (purchases.select("customer_id", parse_dmy("transaction_date").alias("d"))
            .filter(F.col("d").isNotNull())
            .groupBy("customer_id", "d").agg(F.count("*").alias("n")))
    w = Window.partitionBy("customer_id").orderBy("d")
    gaps = days.select("customer_id",
                       F.datediff("d", F.lag("d").over(w)).alias("gap"),
                       F.when(F.col("n") > 1, F.lit(0)).alias("same_day"))
    return (gaps.groupBy("customer_id")
            .agg(F.greatest(F.max("gap"), F.max("same_day")).cast("int").alias("max_gap_days"))
            .filter(F.col("max_gap_days").isNotNull()))


def longest_gap_df(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    gaps = customer_max_gaps(purchases)
    overall = gaps.agg(F.max("max_gap_days").alias("max_gap_days"))
    return (gaps.join(overall, "max_gap_days")
            .join(shoppers.select(*NAME_COLUMNS), "customer_id")
            .select(*NAME_COLUMNS, "max_gap_days"))


def longest_gap(spark: SparkSession, root: str) -> DataFrame:
    purchases, shoppers = _tables(spark, root, "purchases", "shoppers")
    return longest_gap_df(purchases, shoppers)


LONGEST_GAP_SQL = """
WITH d AS (
  SELECT customer_id, try_strptime(transaction_date, '%d.%m.%Y')::DATE AS d, transaction_id
  FROM purchases WHERE try_strptime(transaction_date, '%d.%m.%Y') IS NOT NULL),
g AS (
  SELECT customer_id, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d, transaction_id) AS gap FROM d),
m AS (SELECT customer_id, max(gap)::INTEGER AS max_gap_days FROM g GROUP BY customer_id
      HAVING max(gap) IS NOT NULL)
SELECT s.customer_id, s.first_name, s.last_name, m.max_gap_days
FROM m JOIN shoppers s ON s.customer_id = m.customer_id
WHERE m.max_gap_days = (SELECT max(max_gap_days) FROM m)
"""

# --------------------------------------------------------------------------- pivots and encodings

# Wealth segments pivoted into columns, with their output column names.
WEALTH_SEGMENTS = {"Mass Customer": "mass_customer", "High Net Worth": "high_net_worth",
                   "Affluent Customer": "affluent_customer"}


def segment_industry_pivot_df(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    joined = purchases.select("customer_id", "list_price").join(
        shoppers.select("customer_id", "job_industry_category", "wealth_segment"), "customer_id")
    # Listing the pivot values keeps the plan static and skips the distinct-values pass.
    pivoted = (joined.groupBy("job_industry_category")
               .pivot("wealth_segment", list(WEALTH_SEGMENTS))
               .agg(F.avg(F.col("list_price").cast("double"))))
    return pivoted.select("job_industry_category",
                          *[F.col(f"`{k}`").alias(v) for k, v in WEALTH_SEGMENTS.items()])


def segment_industry_pivot(spark: SparkSession, root: str) -> DataFrame:
    purchases, shoppers = _tables(spark, root, "purchases", "shoppers")
    return segment_industry_pivot_df(purchases, shoppers)


SEGMENT_INDUSTRY_PIVOT_SQL = """
SELECT s.job_industry_category,
       avg(CASE WHEN s.wealth_segment = 'Mass Customer' THEN p.list_price::DOUBLE END) AS mass_customer,
       avg(CASE WHEN s.wealth_segment = 'High Net Worth' THEN p.list_price::DOUBLE END) AS high_net_worth,
       avg(CASE WHEN s.wealth_segment = 'Affluent Customer' THEN p.list_price::DOUBLE END) AS affluent_customer
FROM purchases p JOIN shoppers s ON p.customer_id = s.customer_id
GROUP BY s.job_industry_category
"""


def shopper_encoded_features_df(shoppers: DataFrame) -> DataFrame:
    """Long-form model features: ordinal segment code, state one-hot, scaled valuation.

    The categorical vocabularies are fitted first (bounded, size-checked driver
    results), so the transform is one narrow ``explode`` with a static plan.
    """
    segments = fit_categories(shoppers, "wealth_segment")
    states = fit_categories(shoppers, "state")
    stats = shoppers.agg(F.min("property_valuation").alias("lo"), F.max("property_valuation").alias("hi"),
                         F.avg("property_valuation").alias("mean"),
                         F.stddev_pop("property_valuation").alias("sd")).first()
    x = F.col("property_valuation").cast("double")
    seg_code = F.array_position(F.array(*[F.lit(s) for s in segments]), F.col("wealth_segment")) - 1
    seg_code = F.when(F.col("wealth_segment").isNull(), None).otherwise(seg_code.cast("double"))
    lo, hi, mean, sd = stats["lo"], stats["hi"], stats["mean"], stats["sd"]
    if lo is None:
        minmax = F.lit(None).cast("double")
    elif hi == lo:
        minmax = F.when(x.isNotNull(), F.lit(0.0))
    else:
        minmax = (x - F.lit(float(lo))) / F.lit(float(hi - lo))
    std = F.lit(None).cast("double") if not sd else (x - F.lit(float(mean))) / F.lit(float(sd))
    feats = [F.struct(F.lit("segment_code").alias("feature"), seg_code.alias("value")),
             F.struct(F.lit("valuation_minmax").alias("feature"), minmax.cast("double").alias("value")),
             F.struct(F.lit("valuation_std").alias("feature"), std.cast("double").alias("value"))]
    feats += [F.struct(F.lit(f"state={s}").alias("feature"),
                       F.when(F.col("state") == s, 1.0).otherwise(0.0).alias("value")) for s in states]
    return shoppers.select("customer_id", F.explode(F.array(*feats)).alias("f")).select(
        "customer_id", "f.feature", "f.value")


def shopper_encoded_features(spark: SparkSession, root: str) -> DataFrame:
    return shopper_encoded_features_df(read_table(spark, root, "shoppers"))


SHOPPER_ENCODED_FEATURES_SQL = """
WITH seg AS (SELECT wealth_segment, (row_number() OVER (ORDER BY wealth_segment) - 1)::DOUBLE AS code
             FROM (SELECT DISTINCT wealth_segment FROM shoppers WHERE wealth_segment IS NOT NULL)),
st AS (SELECT DISTINCT state FROM shoppers WHERE state IS NOT NULL),
v AS (SELECT min(property_valuation) lo, max(property_valuation) hi, avg(property_valuation) mu,
             stddev_pop(property_valuation) sd FROM shoppers)
SELECT s.customer_id, 'segment_code' AS feature, seg.code AS value
FROM shoppers s LEFT JOIN seg ON s.wealth_segment = seg.wealth_segment
UNION ALL
SELECT s.customer_id, 'state=' || st.state, CASE WHEN s.state = st.state THEN 1.0 ELSE 0.0 END::DOUBLE
FROM shoppers s CROSS JOIN st
UNION ALL
SELECT s.customer_id, 'valuation_minmax',
       CASE WHEN s.property_valuation IS NULL THEN NULL WHEN v.hi = v.lo THEN 0.0
            ELSE (s.property_valuation - v.lo)::DOUBLE / (v.hi - v.lo) END
FROM shoppers s CROSS JOIN v
UNION ALL
SELECT s.customer_id, 'valuation_std',
       CASE WHEN v.sd = 0 THEN NULL ELSE (s.property_valuation - v.mu) / v.sd END
FROM shoppers s CROSS JOIN v
"""

# --------------------------------------------------------------------------- ingest and constraints


def constraint_report_df(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Key, not-null and foreign-key violations, one row per check, zeros included."""
    s = shoppers.agg(F.count("*").alias("rows"), F.count_distinct("customer_id").alias("keys"),
                     F.count_if(F.col("customer_id").isNull()).alias("null_id"))
    p = purchases.agg(F.count("*").alias("rows"), F.count_distinct("transaction_id").alias("keys"),
                      F.count_if(F.col("transaction_id").isNull()).alias("null_id"),
                      F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
                      F.count_if(F.col("transaction_date").isNull()).alias("null_date"))
    orphans = (purchases.filter(F.col("customer_id").isNotNull()).select("customer_id")
               .join(shoppers.select("customer_id"), "customer_id", "left_anti")
               .agg(F.count("*").alias("orphans")))

    def row(check, table, column, value):
        return F.struct(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                        F.lit(column).alias("column_name"), value.cast("long").alias("violations"))

    s_rows = s.select(F.explode(F.array(
        row("primary_key", "shoppers", "customer_id", F.col("rows") - F.col("keys") - F.col("null_id")),
        row("not_null", "shoppers", "customer_id", F.col("null_id")))).alias("r"))
    p_rows = p.select(F.explode(F.array(
        row("primary_key", "purchases", "transaction_id", F.col("rows") - F.col("keys") - F.col("null_id")),
        row("not_null", "purchases", "transaction_id", F.col("null_id")),
        row("not_null", "purchases", "customer_id", F.col("null_customer")),
        row("not_null", "purchases", "transaction_date", F.col("null_date")))).alias("r"))
    f_rows = orphans.select(F.explode(F.array(
        row("foreign_key", "purchases", "customer_id", F.col("orphans")))).alias("r"))
    return s_rows.unionByName(p_rows).unionByName(f_rows).select("r.*")


def retail_constraint_report(spark: SparkSession, root: str) -> DataFrame:
    shoppers, purchases = _tables(spark, root, "shoppers", "purchases")
    return constraint_report_df(shoppers, purchases)


RETAIL_CONSTRAINT_REPORT_SQL = """
SELECT 'primary_key' AS check_name, 'shoppers' AS table_name, 'customer_id' AS column_name,
       (count(*) - count(DISTINCT customer_id) - count(*) FILTER (WHERE customer_id IS NULL))::BIGINT AS violations
FROM shoppers
UNION ALL SELECT 'primary_key', 'purchases', 'transaction_id',
       (count(*) - count(DISTINCT transaction_id) - count(*) FILTER (WHERE transaction_id IS NULL))::BIGINT
FROM purchases
UNION ALL SELECT 'not_null', 'shoppers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shoppers
UNION ALL SELECT 'not_null', 'purchases', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM purchases
UNION ALL SELECT 'not_null', 'purchases', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM purchases
UNION ALL SELECT 'not_null', 'purchases', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM purchases
UNION ALL SELECT 'foreign_key', 'purchases', 'customer_id', count(*) FROM purchases p
WHERE p.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = p.customer_id)
"""


def custom_product_id(product_id: str = "product_id", list_price: str = "list_price"):
    """``id_<product id>_list_price_<price with two decimals>``; NULL without a price."""
    return F.concat(F.lit("id_"), F.col(product_id).cast("string"), F.lit("_list_price_"),
                    _money(list_price).cast("string"))


def normalize_transactions(purchases: DataFrame, shoppers: DataFrame) -> dict[str, DataFrame]:
    """Split raw transactions into a product table, typed transactions and a quarantine."""
    keyed = purchases.withColumn("custom_product_id", custom_product_id())
    products = (keyed.filter(F.col("custom_product_id").isNotNull())
                .groupBy("custom_product_id")
                .agg(F.max("product_id").alias("product_id"), F.max("brand").alias("brand"),
                     F.max("product_line").alias("product_line"), F.max("product_class").alias("product_class"),
                     F.max("product_size").alias("product_size"),
                     F.max(_money("list_price")).alias("list_price"),
                     F.max(_money("standard_cost")).alias("standard_cost")))
    known = shoppers.select("customer_id")
    transactions = (keyed.join(known, "customer_id", "left_semi")
                    .select("transaction_id", "custom_product_id", "customer_id",
                            parse_dmy("transaction_date").alias("transaction_date"),
                            "online_order", "order_status"))
    quarantine = (purchases.join(known, "customer_id", "left_anti")
                  .withColumn("reason", F.lit("orphan_customer")))
    return {"products": products, "transactions": transactions, "quarantine": quarantine}


def retail_ingest_to(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Read raw tables with explicit schemas, write the normalised tables under ``out``."""
    shoppers, purchases = _tables(spark, root, "shoppers", "purchases")
    parts = normalize_transactions(purchases, shoppers)
    paths = {}
    for name, df in parts.items():
        paths[name] = os.path.join(out, name)
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def retail_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Normalise the raw retail tables, write them, and return the typed transactions.

    The constraint report over the written tables is written beside them.
    """
    out = out or scratch_path(spark, "retail-ingest")
    paths = retail_ingest_to(spark, root, out)
    written = spark.read.parquet(paths["transactions"])
    report = constraint_report_df(read_table(spark, root, "shoppers"), written)
    report.write.mode("overwrite").parquet(os.path.join(out, "constraint_report"))
    return written


RETAIL_INGEST_SQL = """
SELECT p.transaction_id,
       'id_' || p.product_id::VARCHAR || '_list_price_' || p.list_price::DECIMAL(10,2)::VARCHAR AS custom_product_id,
       p.customer_id, try_strptime(p.transaction_date, '%d.%m.%Y')::DATE AS transaction_date,
       p.online_order, p.order_status
FROM purchases p WHERE EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = p.customer_id)
"""

PURCHASES_SCHEMA = SCHEMAS["purchases"]


# --------------------------------------------------------------------------- price distribution


def price_box_stats_df(purchases: DataFrame) -> DataFrame:
    """List-price quartiles, IQR, whiskers and outlier count per product line (NULL line included)."""
    stats = box_stats(purchases.select("product_line", "list_price"), "list_price", ["product_line"])
    return stats.select("product_line", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                        "outliers")


def price_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return price_box_stats_df(read_table(spark, root, "purchases"))


PRICE_BOX_STATS_SQL = """
WITH q AS (
  SELECT product_line, count(list_price) AS n,
         quantile_cont(list_price::DOUBLE, 0.25) AS q1, quantile_cont(list_price::DOUBLE, 0.5) AS median,
         quantile_cont(list_price::DOUBLE, 0.75) AS q3
  FROM purchases GROUP BY product_line),
f AS (
  SELECT p.product_line, p.list_price::DOUBLE AS x,
         p.list_price::DOUBLE BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) AS inside
  FROM purchases p JOIN q ON p.product_line IS NOT DISTINCT FROM q.product_line)
SELECT q.product_line, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       w.lower_whisker, w.upper_whisker, w.outliers
FROM q JOIN (
  SELECT product_line, min(x) FILTER (WHERE inside) AS lower_whisker, max(x) FILTER (WHERE inside) AS upper_whisker,
         count(*) FILTER (WHERE x IS NOT NULL AND NOT inside) AS outliers
  FROM f GROUP BY product_line) w ON q.product_line IS NOT DISTINCT FROM w.product_line
"""


def online_share_pivot_df(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Percentage of online orders per product line, for each wealth segment and for all."""
    rows = purchases.where(F.col("online_order").isin("True", "False")).join(
        shoppers.select("customer_id", "wealth_segment"), "customer_id")

    def percent(chosen: Column) -> Column:
        """Rounded half up to two decimals in whole numbers, so that no binary fraction tips a tie."""
        n = F.count_if(chosen)
        online = F.count_if(chosen & (F.col("online_order") == "True"))
        return F.when(n > 0, F.floor((online * 20_000 + n - (online * 20_000 + n) % (2 * n)) / (2 * n)) / 100)
    return rows.groupBy("product_line").agg(
        *[percent(F.col("wealth_segment").eqNullSafe(k)).alias(v) for k, v in WEALTH_SEGMENTS.items()],
        percent(F.lit(True)).alias("all_segments"))


def online_share_pivot(spark: SparkSession, root: str) -> DataFrame:
    return online_share_pivot_df(*_tables(spark, root, "purchases", "shoppers"))


ONLINE_SHARE_PIVOT_SQL = """
WITH r AS (SELECT p.product_line, s.wealth_segment AS seg, p.online_order = 'True' AS o
           FROM purchases p JOIN shoppers s USING (customer_id) WHERE p.online_order IN ('True', 'False')),
g AS (SELECT product_line,
             count(*) FILTER (seg = 'Mass Customer') AS m, count(*) FILTER (seg = 'Mass Customer' AND o) AS mo,
             count(*) FILTER (seg = 'High Net Worth') AS h, count(*) FILTER (seg = 'High Net Worth' AND o) AS ho,
             count(*) FILTER (seg = 'Affluent Customer') AS a, count(*) FILTER (seg = 'Affluent Customer' AND o) AS ao,
             count(*) AS n, count(*) FILTER (o) AS no FROM r GROUP BY product_line)
SELECT product_line, ((20000 * mo + m) // nullif(2 * m, 0)) / 100.0::DOUBLE AS mass_customer,
       ((20000 * ho + h) // nullif(2 * h, 0)) / 100.0::DOUBLE AS high_net_worth,
       ((20000 * ao + a) // nullif(2 * a, 0)) / 100.0::DOUBLE AS affluent_customer,
       ((20000 * no + n) // nullif(2 * n, 0)) / 100.0::DOUBLE AS all_segments
FROM g
"""


def text_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Filled and distinct values of every text column, with the most frequent value (ties: the smallest)."""
    names = [name for name, kind in df.dtypes if kind == "string"]
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names]))
                       .alias("v")).select("v.*").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    filled = F.col("value").isNotNull()
    return values.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("count"), F.count("value").alias("unique_values"),
        F.min(F.when(filled, F.struct((-F.col("n")).alias("less"), "value"))).alias("best")) \
        .select(F.lit(table_name).alias("table_name"), "column_name", "count", "unique_values",
                F.col("best.value").alias("top"), (-F.col("best.less")).alias("freq"))


def text_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Description of the text columns of the raw retail tables."""
    purchases, shoppers = _tables(spark, root, "purchases", "shoppers")
    return text_columns(shoppers, "shoppers").unionByName(text_columns(purchases, "purchases"))


def shared_buyers(bought: DataFrame) -> DataFrame:
    """Customers of both, and of each, for every pair of products that some customer bought both of.

    ``bought`` has each customer and product once, so no customer has more rows than there are products.
    """
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    first, second = (bought.select("customer_id", F.col("product_id").alias(c)) for c in ("product_a", "product_b"))
    pairs = first.join(second, "customer_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("customers"))
    for side in ("product_a", "product_b"):
        pairs = pairs.join(buyers.select(F.col("product_id").alias(side), F.col("buyers").alias(f"{side}_buyers")), side)
    return pairs


def products_bought_together_df(purchases: DataFrame) -> DataFrame:
    """Shared customers and lift of every pair of products that some customer bought both of."""
    everyone = purchases.agg(F.count_distinct("customer_id")).scalar()
    pairs = shared_buyers(purchases.select("customer_id", "product_id").distinct())
    return pairs.select("product_a", "product_b", "customers", (
        F.col("customers") * everyone / (F.col("product_a_buyers") * F.col("product_b_buyers"))).alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products_bought_together_df(read_table(spark, root, "purchases"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM purchases),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers,
       count(*) * (SELECT count(DISTINCT customer_id) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id GROUP BY 1, 2
"""


def product_recommendations_df(purchases: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` products that each customer hasn't bought and that are most similar to those they have.

    Products are similar as far as the same customers buy them (cosine). The similarities are one small table.
    Purchases are dealt out by customer once; scores and ranks then need no further shuffle.
    """
    bought = purchases.select("customer_id", "product_id").dropna().distinct()
    cosine = F.col("customers") / F.sqrt(F.col("product_a_buyers") * F.col("product_b_buyers"))
    both_ways = F.array(*[F.struct(F.col(a).alias("product_id"), F.col(b).alias("other"), cosine.alias("similarity"))
                          for a, b in (("product_a", "product_b"), ("product_b", "product_a"))])
    ways = shared_buyers(bought).select(F.inline(both_ways))
    # A product's row with itself marks it as bought.
    owned = bought.select("product_id", F.col("product_id").alias("other"), F.lit(None).cast("double").alias("similarity")).distinct()
    scores = bought.repartition("customer_id").join(ways.unionByName(owned), "product_id").groupBy("customer_id", "other").agg(
        F.round(F.sum("similarity"), 6).alias("score"), F.bool_or(F.col("similarity").isNull()).alias("has_it"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "other")
    return scores.where("NOT has_it AND score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count) \
        .select("customer_id", "rank", F.col("other").alias("product_id"), "score")


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return product_recommendations_df(read_table(spark, root, "purchases"))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT customer_id, product_id FROM purchases),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
s AS (SELECT x.product_id AS p, y.product_id AS q, count(*) / sqrt(any_value(nx.n) * any_value(ny.n)) AS s
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
      JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id GROUP BY 1, 2),
c AS (SELECT customer_id, q AS product_id, round(sum(s), 6) AS score FROM b JOIN s ON s.p = b.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank
      FROM c ANTI JOIN b USING (customer_id, product_id) WHERE score > 0)
SELECT customer_id, rank, product_id, score FROM r WHERE rank <= 5
"""
