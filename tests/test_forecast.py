import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import forecast
from tessera.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    ("convert_weather_numeric", forecast.convert_weather_numeric, forecast.CONVERT_WEATHER_NUMERIC_SQL),
    ("impute_weather_by_station", forecast.impute_weather_by_station, forecast.IMPUTE_WEATHER_BY_STATION_SQL),
    ("interpolate_temperature", forecast.interpolate_temperature, forecast.INTERPOLATE_TEMPERATURE_SQL),
    ("rolling_weather_features", forecast.rolling_weather_features, forecast.ROLLING_WEATHER_FEATURES_SQL),
    ("weather_features", forecast.weather_features, forecast.WEATHER_FEATURES_SQL),
    ("weather_code_flags", forecast.weather_code_flags, forecast.WEATHER_CODE_FLAGS_SQL),
    ("weather_describe", forecast.weather_describe, forecast.WEATHER_DESCRIBE_SQL),
    ("weather_missing_report", forecast.weather_missing_report, forecast.WEATHER_MISSING_REPORT_SQL),
    ("load_sales_weather", forecast.load_sales_weather, forecast.LOAD_SALES_WEATHER_SQL),
    ("remove_zero_sales", forecast.remove_zero_sales, forecast.REMOVE_ZERO_SALES_SQL),
    ("sales_rank", forecast.sales_rank, forecast.SALES_RANK_SQL),
    ("weekly_extreme", forecast.weekly_extreme, forecast.WEEKLY_EXTREME_SQL),
    ("calendar_features", forecast.calendar_features, forecast.CALENDAR_FEATURES_SQL),
    ("holiday_flag", forecast.holiday_flag, forecast.HOLIDAY_FLAG_SQL),
    ("daily_series", forecast.daily_series, forecast.DAILY_SERIES_SQL),
    ("training_windows", forecast.training_windows, forecast.TRAINING_WINDOWS_SQL),
    ("multi_horizon_windows", forecast.multi_horizon_windows, forecast.MULTI_HORIZON_WINDOWS_SQL),
    ("split_fixed", forecast.split_fixed, forecast.SPLIT_FIXED_SQL),
    ("scale_per_series", forecast.scale_per_series, forecast.SCALE_PER_SERIES_SQL),
    ("sales_trend", forecast.sales_trend, forecast.SALES_TREND_SQL),
    ("forecast_metrics", forecast.forecast_metrics, forecast.FORECAST_METRICS_SQL),
    ("duplicate_rows", forecast.duplicate_rows, forecast.DUPLICATE_ROWS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_forecast_matches_sql(spark, request, which, name, fn, sql):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql)


def _design_numpy(root):
    con = duck(root)
    conv = forecast._convert_sql
    rows = con.execute(f"""
        SELECT s.units, {conv('w.tavg')} AS tavg, {conv('w.preciptotal')} AS p,
               CASE WHEN isodow(s.date) >= 6 THEN 1.0 ELSE 0.0 END AS we
        FROM unit_sales s JOIN store_stations k USING (store_nbr)
        JOIN station_weather w ON w.station_nbr = k.station_nbr AND w.date = s.date
        WHERE (s.store_nbr, s.item_nbr) IN (SELECT (store_nbr, item_nbr) FROM unit_sales
                                            GROUP BY store_nbr, item_nbr HAVING sum(units) > 0)""").fetchall()
    a = np.array([r for r in rows if r[1] is not None and r[2] is not None], dtype=float)
    return np.column_stack([np.ones(len(a)), a[:, 1:]]), a[:, 0]


def test_regressions_match_numpy(spark, sf001):
    x, y = _design_numpy(sf001)
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in forecast.ols_units_weather(spark, sf001).collect()}
    assert np.allclose([got[t] for t in forecast.REGRESSION_TERMS], coef, rtol=1e-6, atol=1e-8)
    # Ridge with an unpenalised intercept, by brute-force centring.
    xm, ym = x[:, 1:].mean(0), y.mean()
    w = np.linalg.solve((x[:, 1:] - xm).T @ (x[:, 1:] - xm) + np.eye(3), (x[:, 1:] - xm).T @ (y - ym))
    got = {r["term"]: r["coefficient"] for r in forecast.ridge_units_weather(spark, sf001).collect()}
    assert np.allclose([got[t] for t in forecast.REGRESSION_TERMS], [ym - xm @ w, *w], rtol=1e-6)
    # Gradient descent row by row, as the textbook writes it.
    xs = x.copy()
    xs[:, 1:] = (x[:, 1:] - xm) / x[:, 1:].std(0)
    wv = np.zeros(4)
    for _ in range(1000):
        wv = wv - 0.01 * (2 / len(y)) * xs.T @ (xs @ wv - y)
    got = forecast.gd_units_weather(spark, sf001).collect()
    assert np.allclose([{r["term"]: r["weight"] for r in got}[t] for t in forecast.REGRESSION_TERMS], wv, rtol=1e-6)
    assert np.isclose(got[0]["final_mse"], np.mean((xs @ wv - y) ** 2), rtol=1e-6)
    res = xs @ np.ones(4) - y
    got = forecast.mse_gradient_at_ones(spark, sf001).collect()
    assert np.isclose(got[0]["mse"], np.mean(res ** 2), rtol=1e-6)
    assert np.allclose([{r["term"]: r["gradient"] for r in got}[t] for t in forecast.REGRESSION_TERMS],
                       2 / len(y) * xs.T @ res, rtol=1e-6, atol=1e-8)


def test_interpolation_example(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([None, 1.0, None, None, 4.0, None])],
                               "k int, pos int, v double")
    got = [r["f"] for r in forecast.interpolate_by_position(df, ["k"], "pos", "v", "f").orderBy("pos").collect()]
    assert got == [1.0, 1.0, 2.0, 3.0, 4.0, 4.0]
    assert F is not None


def test_forecast_prep_joins_all_features(spark, sf001):
    df = forecast.forecast_prep(spark, sf001)
    keys = ["date", *forecast.SERIES_KEYS]
    clean = forecast.remove_zero_sales(spark, sf001).dropDuplicates(keys).join(
        read_table(spark, sf001, "store_stations"), "store_nbr").join(forecast.station_days(read_table(spark, sf001, "station_weather")), ["station_nbr", "date"])
    assert df.count() == clean.count() == df.dropDuplicates(keys).count()
    assert df.join(clean.select(*keys, F.col("units").alias("u")), keys).where("units <> u").count() == 0
    calendar = forecast.calendar_features(spark, sf001).select("date", F.col("weekday").alias("w"), F.col("doy_sin").alias("s"))
    holidays = forecast.holiday_flag(spark, sf001).select("date", F.col("is_holiday").alias("h"))
    assert df.join(calendar, "date").join(holidays, "date").where("weekday <> w OR doy_sin <> s OR is_holiday <> h").count() == 0
    assert df.where("tavg IS NULL").count() == 0 or df.groupBy("station_nbr").agg(F.count("tavg").alias("n")).where("n = 0").count() > 0
    assert df.where("temp_range <> tmax - tmin").count() == 0 and {"tavg_prev3", "store_rank", "item_rank", "unique_id"} <= set(df.columns)


def test_long_series_are_spread_over_tasks(spark):
    """Two days a year apart make a long series out of two rows: many tasks must share that."""
    sales = spark.range(400).selectExpr("date_add(date'2012-01-01', int(id % 2) * 365) AS date", "id div 2 AS store_nbr", "1 AS item_nbr", "3 AS units")
    rows = forecast.scale_per_series_df(forecast.daily_series_df(sales)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in rows) == 200 * 366
    assert max(r["count"] for r in rows) < 0.4 * 200 * 366
