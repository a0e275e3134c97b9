import pytest

from tessera.plans import retail
from tests.oracle import assert_same

CASES = [
    ("brands_above_cost", retail.brands_above_cost, retail.BRANDS_ABOVE_COST_SQL),
    ("approved_in_period", retail.approved_in_period, retail.APPROVED_IN_PERIOD_SQL),
    ("titles_with_prefix", retail.titles_with_prefix, retail.TITLES_WITH_PREFIX_SQL),
    ("brands_bought_by_industry", retail.brands_bought_by_industry, retail.BRANDS_BOUGHT_BY_INDUSTRY_SQL),
    ("online_buyers_of_brands", retail.online_buyers_of_brands, retail.ONLINE_BUYERS_OF_BRANDS_SQL),
    ("customers_without_transactions", retail.customers_without_transactions,
     retail.CUSTOMERS_WITHOUT_TRANSACTIONS_SQL),
    ("buyers_at_max_cost", retail.buyers_at_max_cost, retail.BUYERS_AT_MAX_COST_SQL),
    ("active_in_period", retail.active_in_period, retail.ACTIVE_IN_PERIOD_SQL),
    ("customers_by_industry", retail.customers_by_industry, retail.CUSTOMERS_BY_INDUSTRY_SQL),
    ("monthly_revenue_by_industry", retail.monthly_revenue_by_industry, retail.MONTHLY_REVENUE_BY_INDUSTRY_SQL),
    ("online_orders_by_brand", retail.online_orders_by_brand, retail.ONLINE_ORDERS_BY_BRAND_SQL),
    ("customer_totals", retail.customer_totals, retail.CUSTOMER_TOTALS_SQL),
    ("extreme_spenders", retail.extreme_spenders, retail.EXTREME_SPENDERS_SQL),
    ("first_transactions", retail.first_transactions, retail.FIRST_TRANSACTIONS_SQL),
    ("longest_gap", retail.longest_gap, retail.LONGEST_GAP_SQL),
    ("segment_industry_pivot", retail.segment_industry_pivot, retail.SEGMENT_INDUSTRY_PIVOT_SQL),
    ("shopper_encoded_features", retail.shopper_encoded_features, retail.SHOPPER_ENCODED_FEATURES_SQL),
    ("retail_constraint_report", retail.retail_constraint_report, retail.RETAIL_CONSTRAINT_REPORT_SQL),
    ("retail_ingest", retail.retail_ingest, retail.RETAIL_INGEST_SQL),
    ("price_box_stats", retail.price_box_stats, retail.PRICE_BOX_STATS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_retail_matches_sql(spark, request, which, name, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def test_customer_totals_match_a_plain_pass(spark, odd):
    from decimal import Decimal

    from tessera.sources.tables import read_table
    prices = {}
    for r in read_table(spark, odd, "purchases").select("customer_id", "list_price").collect():
        prices.setdefault(r["customer_id"], []).append(None if r["list_price"] is None else Decimal(f"{r['list_price']:.2f}"))
    want = {}
    for customer, all_prices in prices.items():
        known = [p for p in all_prices if p is not None]
        want[customer] = (sum(known) if known else None, max(known, default=None), min(known, default=None), len(all_prices))
    got = retail.customer_totals(spark, odd).collect()
    assert {r["customer_id"]: (r["total_sum"], r["max_price"], r["min_price"], r["transaction_count"]) for r in got} == want


def test_ingest_report_counts_dates_that_do_not_parse(spark, tmp_path):
    """Three purchases made up for the test: a good one, one with a broken date, one of an unknown customer."""
    from tessera.sources.tables import SCHEMAS
    blank = [None] * 6
    rows = [(1, 1, 1, "3.4.2017", "True", "Approved", *blank), (2, 1, 1, "soon", "True", "Approved", *blank), (3, 1, 9, "3.4.2017", "True", "Approved", *blank)]
    spark.createDataFrame(rows, SCHEMAS["purchases"]).write.parquet(str(tmp_path / "purchases.parquet"))
    spark.createDataFrame([(1, *[None] * 14)], SCHEMAS["shoppers"]).write.parquet(str(tmp_path / "shoppers.parquet"))
    out = tmp_path / "out"
    assert retail.retail_ingest(spark, str(tmp_path), str(out)).count() == 2
    report = {(r["check_name"], r["column_name"]): r["violations"] for r in spark.read.parquet(str(out / "constraint_report")).collect()}
    assert report["not_null", "transaction_date"] == 1 and report["foreign_key", "customer_id"] == 0
    assert [r["reason"] for r in spark.read.parquet(str(out / "quarantine")).collect()] == ["orphan_customer"]
