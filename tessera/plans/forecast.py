"""Store sales and weather: cleaning, features, training sets and simple models.

Inputs are ``unit_sales`` (daily units per store and item), ``store_stations``
(which weather station serves a store) and ``station_weather`` (raw text).
Weather is converted and cleaned per station-day *before* it meets sales, so
row-based operators (rolling means, interpolation) run on one row per day and
the join happens once.  Per-series windows hold at most one row per calendar
day of a series, so their size is bounded by the time span, not the data.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import hhmm_minutes, season, weekday
from tessera.functions.numeric import MISSING_MARKERS, TRACE_MARKERS, convert_numeric, is_plain_decimal, trimmed
from tessera.operators import linear
from tessera.operators.encoding import multi_hot_codes
from tessera.operators.ranking import with_dense_rank
from tessera.sources.tables import WEATHER_TEXT_COLUMNS, read_table

MAX_WEATHER_CODES = 1_000

NUMERIC_WEATHER = [c for c in WEATHER_TEXT_COLUMNS if c != "codesum"]
TEMPERATURES = ["tmax", "tmin", "tavg", "dewpoint"]
SERIES_KEYS = ["store_nbr", "item_nbr"]
REGRESSION_TERMS = ["intercept", "tavg", "preciptotal", "is_weekend"]


def _sales(spark, root):
    return read_table(spark, root, "unit_sales")


def _weather(spark, root):
    return read_table(spark, root, "station_weather")


# --------------------------------------------------------------------------- weather cleaning


def convert_weather_numeric_df(weather: DataFrame) -> DataFrame:
    return weather.select("station_nbr", "date",
                          *[convert_numeric(c).alias(c) if c != "codesum" else F.col(c)
                            for c in WEATHER_TEXT_COLUMNS])


def convert_weather_numeric(spark: SparkSession, root: str) -> DataFrame:
    return convert_weather_numeric_df(_weather(spark, root))


def _convert_sql(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN {t} IN ('M', 'm', '-') THEN NULL WHEN {t} IN ('T', 't') THEN 0.0 "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) "
            f"ELSE NULL END")


_CONVERTED_SQL = ("SELECT station_nbr, date, " + ", ".join(
    (f"{_convert_sql(c)} AS {c}" if c != "codesum" else c) for c in WEATHER_TEXT_COLUMNS)
    + " FROM station_weather")
CONVERT_WEATHER_NUMERIC_SQL = _CONVERTED_SQL
_STATION_DAYS_SQL = f"SELECT DISTINCT * FROM ({_CONVERTED_SQL})"


def station_days(weather: DataFrame) -> DataFrame:
    """Converted weather with repeated station-day rows reduced to one."""
    return convert_weather_numeric_df(weather).dropDuplicates(["station_nbr", "date"])


def impute_by_group_mean(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Replace NULLs by the group's mean; all-NULL groups stay NULL (aggregate + join back)."""
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"__mean_{c}") for c in cols])
    return (df.join(means, keys, "left")
            .withColumns({c: F.coalesce(F.col(c), F.col(f"__mean_{c}")) for c in cols})
            .drop(*[f"__mean_{c}" for c in cols]))


def impute_weather_by_station_df(weather: DataFrame) -> DataFrame:
    days = station_days(weather).select("station_nbr", "date", *TEMPERATURES)
    return impute_by_group_mean(days, ["station_nbr"], TEMPERATURES)


def impute_weather_by_station(spark: SparkSession, root: str) -> DataFrame:
    return impute_weather_by_station_df(_weather(spark, root))


IMPUTE_WEATHER_BY_STATION_SQL = f"""
SELECT station_nbr, date,
""" + ",\n".join(f"coalesce({c}, avg({c}) OVER (PARTITION BY station_nbr)) AS {c}" for c in TEMPERATURES) + f"""
FROM ({_STATION_DAYS_SQL})
"""


def interpolate_by_position(df: DataFrame, keys: list[str], order: str, col: str, out: str) -> DataFrame:
    """Linear interpolation of ``col`` over row position within each key; the ends take
    the nearest known value.  Two running frames (forward and reversed) find the
    neighbouring known values, so no frame reaches to the end of the partition."""
    w = Window.partitionBy(*keys).orderBy(order)
    fwd = w.rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    pos = F.col("__pos")
    known_pos = F.when(F.col(col).isNotNull(), pos)
    staged = df.withColumn("__pos", F.row_number().over(w))
    staged = staged.select("*", F.last(col, True).over(fwd).alias("__pv"),
                           F.last(known_pos, True).over(fwd).alias("__pp"))
    staged = staged.select("*", F.last(col, True).over(bwd).alias("__nv"),
                           F.last(known_pos, True).over(bwd).alias("__np"))
    interp = F.col("__pv") + (F.col("__nv") - F.col("__pv")) * (pos - F.col("__pp")) / (F.col("__np") - F.col("__pp"))
    filled = (F.when(F.col(col).isNotNull(), F.col(col))
              .when(F.col("__pv").isNotNull() & F.col("__nv").isNotNull(), interp)
              .otherwise(F.coalesce("__pv", "__nv")))
    return staged.withColumn(out, filled.cast("double")).drop("__pos", "__pv", "__pp", "__nv", "__np")


def interpolate_temperature_df(weather: DataFrame) -> DataFrame:
    days = station_days(weather).select("station_nbr", "date", "tavg")
    return interpolate_by_position(days, ["station_nbr"], "date", "tavg", "tavg_filled")


def interpolate_temperature(spark: SparkSession, root: str) -> DataFrame:
    return interpolate_temperature_df(_weather(spark, root))


INTERPOLATE_TEMPERATURE_SQL = f"""
WITH d AS (SELECT station_nbr, date, tavg,
                  row_number() OVER (PARTITION BY station_nbr ORDER BY date) AS pos
           FROM ({_STATION_DAYS_SQL})),
n AS (SELECT *,
        last_value(tavg IGNORE NULLS) OVER (PARTITION BY station_nbr ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        last_value(CASE WHEN tavg IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_nbr ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
        first_value(tavg IGNORE NULLS) OVER (PARTITION BY station_nbr ORDER BY pos
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
        first_value(CASE WHEN tavg IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY station_nbr ORDER BY pos
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
      FROM d)
SELECT station_nbr, date, tavg,
       CASE WHEN tavg IS NOT NULL THEN tavg
            WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp)
            ELSE coalesce(pv, nv) END AS tavg_filled
FROM n
"""


def previous_rows_mean(df: DataFrame, keys: list[str], order: str, col: str, n: int, out: str) -> DataFrame:
    """Mean of ``col`` over the ``n`` rows before this one; NULL unless all ``n`` are known."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-n, -1)
    return df.withColumn(out, F.when(F.count(col).over(w) == n, F.avg(col).over(w)))


def rolling_weather_features_df(weather: DataFrame, n: int = 3) -> DataFrame:
    days = station_days(weather).select("station_nbr", "date", "tavg", "preciptotal")
    days = previous_rows_mean(days, ["station_nbr"], "date", "tavg", n, "tavg_prev3")
    days = previous_rows_mean(days, ["station_nbr"], "date", "preciptotal", n, "preciptotal_prev3")
    return days.select("station_nbr", "date", "tavg_prev3", "preciptotal_prev3")


def rolling_weather_features(spark: SparkSession, root: str) -> DataFrame:
    return rolling_weather_features_df(_weather(spark, root))


ROLLING_WEATHER_FEATURES_SQL = f"""
SELECT station_nbr, date,
  CASE WHEN count(tavg) OVER w = 3 THEN avg(tavg) OVER w END AS tavg_prev3,
  CASE WHEN count(preciptotal) OVER w = 3 THEN avg(preciptotal) OVER w END AS preciptotal_prev3
FROM ({_STATION_DAYS_SQL})
WINDOW w AS (PARTITION BY station_nbr ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""


def weather_features_df(weather: DataFrame) -> DataFrame:
    d = station_days(weather)
    return d.select(
        "station_nbr", "date", (F.col("tmax") - F.col("tmin")).alias("temp_range"),
        (F.col("preciptotal") > 0.5).alias("heavy_rain"),
        (F.col("tavg") - 0.55 * (1 - F.col("dewpoint") / 100) * (F.col("tavg") - 58)
         - 0.35 * F.col("avgspeed")).alias("comfort"),
        (hhmm_minutes("sunset") - hhmm_minutes("sunrise")).cast("double").alias("daylight_minutes"))


def weather_features(spark: SparkSession, root: str) -> DataFrame:
    return weather_features_df(_weather(spark, root))


WEATHER_FEATURES_SQL = f"""
SELECT station_nbr, date, tmax - tmin AS temp_range, preciptotal > 0.5 AS heavy_rain,
       tavg - 0.55 * (1 - dewpoint / 100) * (tavg - 58) - 0.35 * avgspeed AS comfort,
       ((floor(sunset / 100) * 60 + sunset % 100) - (floor(sunrise / 100) * 60 + sunrise % 100))::DOUBLE
           AS daylight_minutes
FROM ({_STATION_DAYS_SQL})
"""


def weather_code_flags_df(weather: DataFrame, min_share: float = 0.01) -> DataFrame:
    days = (weather.dropDuplicates(["station_nbr", "date"])
            .select("station_nbr", "date", multi_hot_codes("codesum").alias("codes")))
    total_days = days.agg(F.count("*")).scalar()
    exploded = days.select("station_nbr", "date", F.explode("codes").alias("code"))
    # The kept codes are a tiny vocabulary (bounded by the code alphabet): broadcast it.
    kept = (exploded.groupBy("code").agg(F.count("*").alias("n"))
            .filter(F.col("n") / total_days >= min_share).select("code"))
    return exploded.join(F.broadcast(kept), "code").select("station_nbr", "date", "code")


def weather_code_flags(spark: SparkSession, root: str) -> DataFrame:
    return weather_code_flags_df(_weather(spark, root))


WEATHER_CODE_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM station_weather),
e AS (SELECT DISTINCT station_nbr, date, unnest(string_split(coalesce(codesum, ''), ' ')) AS code FROM d),
e2 AS (SELECT * FROM e WHERE code <> ''),
k AS (SELECT code FROM e2 GROUP BY code HAVING count(*) >= 0.01 * (SELECT count(*) FROM d))
SELECT station_nbr, date, code FROM e2 WHERE code IN (SELECT code FROM k)
"""


def weather_describe_df(weather: DataFrame) -> DataFrame:
    conv = convert_weather_numeric_df(weather)
    long = conv.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in NUMERIC_WEATHER])).alias("p")
    ).select("p.*")
    stats = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.percentile("v", 0.25).alias("q25"), F.percentile("v", 0.5).alias("q50"),
        F.percentile("v", 0.75).alias("q75"), F.max("v").alias("max"))
    return stats


def weather_describe(spark: SparkSession, root: str) -> DataFrame:
    return weather_describe_df(_weather(spark, root))


WEATHER_DESCRIBE_SQL = f"""
WITH c AS ({_CONVERTED_SQL}),
l AS (UNPIVOT c ON {", ".join(NUMERIC_WEATHER)} INTO NAME column_name VALUE v),
names AS (SELECT unnest([{", ".join(repr(c) for c in NUMERIC_WEATHER)}]) AS column_name)
SELECT names.column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM names LEFT JOIN l ON l.column_name = names.column_name GROUP BY names.column_name
"""


def weather_missing_report_df(weather: DataFrame) -> DataFrame:
    def missing(c: str) -> Column:
        t = trimmed(c)
        return F.col(c).isNull() | t.isin(*MISSING_MARKERS) | ~(t.isin(*TRACE_MARKERS) | is_plain_decimal(c))

    any_missing = weather.agg(F.count_if(F.greatest(*[missing(c) for c in NUMERIC_WEATHER]))).scalar()
    long = weather.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in NUMERIC_WEATHER])).alias("p")
    ).select("p.*")
    t = trimmed("raw")
    return long.groupBy("column_name").agg(
        F.count_if(F.col("raw").isNull()).alias("null_count"),
        F.count_if(t.isin("M", "m")).alias("m_count"),
        F.count_if(t.isin(*TRACE_MARKERS)).alias("trace_count"),
        F.count_if(t == "-").alias("dash_count"),
        F.count_if(F.col("raw").isNotNull() & ~t.isin("M", "m", "-", *TRACE_MARKERS) & ~is_plain_decimal("raw"))
        .alias("unparsable_count"),
    ).select("*", any_missing.alias("rows_any_missing"))


def weather_missing_report(spark: SparkSession, root: str) -> DataFrame:
    return weather_missing_report_df(_weather(spark, root))


_PLAIN = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _missing_sql(c):
    return (f"({c} IS NULL OR trim({c}) IN ('M','m','-') OR NOT (trim({c}) IN ('T','t') "
            f"OR regexp_full_match(trim({c}), {_PLAIN})))")


WEATHER_MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       count(*) FILTER (WHERE trim({c}) IN ('M', 'm')) AS m_count,
       count(*) FILTER (WHERE trim({c}) IN ('T', 't')) AS trace_count,
       count(*) FILTER (WHERE trim({c}) = '-') AS dash_count,
       count(*) FILTER (WHERE trim({c}) NOT IN ('M', 'm', '-', 'T', 't')
                        AND NOT regexp_full_match(trim({c}), {_PLAIN})) AS unparsable_count,
       (SELECT count(*) FROM station_weather WHERE {" OR ".join(_missing_sql(x) for x in NUMERIC_WEATHER)})
           AS rows_any_missing
FROM station_weather""" for c in NUMERIC_WEATHER)


# --------------------------------------------------------------------------- sales and weather joined


def load_sales_weather_df(sales: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    mapped = sales.join(stations, "store_nbr")
    return mapped.join(weather, ["station_nbr", "date"]).select(
        "date", "store_nbr", "item_nbr", "units", "station_nbr", *WEATHER_TEXT_COLUMNS)


def load_sales_weather(spark: SparkSession, root: str) -> DataFrame:
    return load_sales_weather_df(_sales(spark, root), read_table(spark, root, "store_stations"),
                                 _weather(spark, root))


LOAD_SALES_WEATHER_SQL = f"""
SELECT s.date, s.store_nbr, s.item_nbr, s.units, k.station_nbr, {", ".join("w." + c for c in WEATHER_TEXT_COLUMNS)}
FROM unit_sales s JOIN store_stations k ON s.store_nbr = k.store_nbr
JOIN station_weather w ON w.station_nbr = k.station_nbr AND w.date = s.date
"""


def remove_zero_sales_df(sales: DataFrame) -> DataFrame:
    selling = sales.groupBy(*SERIES_KEYS).agg(F.sum("units").alias("t")).filter("t > 0").select(*SERIES_KEYS)
    return sales.join(selling, SERIES_KEYS, "left_semi").select(*sales.columns)


def remove_zero_sales(spark: SparkSession, root: str) -> DataFrame:
    return remove_zero_sales_df(_sales(spark, root))


REMOVE_ZERO_SALES_SQL = """
SELECT * FROM unit_sales s WHERE (store_nbr, item_nbr) IN
  (SELECT (store_nbr, item_nbr) FROM unit_sales GROUP BY store_nbr, item_nbr HAVING sum(units) > 0)
"""


def sales_rank_df(sales: DataFrame) -> DataFrame:
    series = sales.groupBy(*SERIES_KEYS).agg(F.sum("units").alias("series_total"),
                                             F.avg("units").alias("series_mean"))
    stores = series.groupBy("store_nbr").agg(F.sum("series_total").alias("store_total"))
    stores = with_dense_rank(stores, "store_total", "store_rank")
    items = series.groupBy("item_nbr").agg(F.sum("series_total").alias("item_total"))
    items = with_dense_rank(items, "item_total", "item_rank")
    return (series.join(stores, "store_nbr").join(items, "item_nbr")
            .select("store_nbr", "item_nbr", F.col("series_total").cast("long"), "series_mean",
                    F.col("store_total").cast("long"), F.col("item_total").cast("long"),
                    "store_rank", "item_rank"))


def sales_rank(spark: SparkSession, root: str) -> DataFrame:
    return sales_rank_df(_sales(spark, root))


SALES_RANK_SQL = """
WITH s AS (SELECT store_nbr, item_nbr, sum(units) AS series_total, avg(units) AS series_mean
           FROM unit_sales GROUP BY 1, 2),
st AS (SELECT store_nbr, sum(series_total) AS store_total FROM s GROUP BY 1),
it AS (SELECT item_nbr, sum(series_total) AS item_total FROM s GROUP BY 1)
SELECT s.store_nbr, s.item_nbr, s.series_total::BIGINT AS series_total, s.series_mean,
       st.store_total::BIGINT AS store_total, it.item_total::BIGINT AS item_total,
       dense_rank() OVER (ORDER BY st.store_total DESC)::INTEGER AS store_rank,
       dense_rank() OVER (ORDER BY it.item_total DESC)::INTEGER AS item_rank
FROM s JOIN st USING (store_nbr) JOIN it USING (item_nbr)
"""


def weekly_extreme_df(sales: DataFrame) -> DataFrame:
    weeks = (sales.groupBy("store_nbr", F.expr("extract(YEAROFWEEK FROM date)").cast("int").alias("iso_year"),
                           F.weekofyear("date").alias("iso_week"))
             .agg(F.sum("units").cast("long").alias("week_units")))
    bounds = weeks.groupBy("store_nbr").agg(F.max("week_units").alias("best"), F.min("week_units").alias("worst"))
    best = weeks.join(bounds, "store_nbr").filter(F.col("week_units") == F.col("best")).withColumn("which", F.lit("best"))
    worst = weeks.join(bounds, "store_nbr").filter(F.col("week_units") == F.col("worst")).withColumn("which", F.lit("worst"))
    cols = ["store_nbr", "iso_year", "iso_week", "week_units", "which"]
    return best.select(*cols).unionByName(worst.select(*cols))


def weekly_extreme(spark: SparkSession, root: str) -> DataFrame:
    return weekly_extreme_df(_sales(spark, root))


WEEKLY_EXTREME_SQL = """
WITH w AS (SELECT store_nbr, isoyear(date)::INTEGER AS iso_year, week(date)::INTEGER AS iso_week,
                  sum(units)::BIGINT AS week_units FROM unit_sales GROUP BY 1, 2, 3),
b AS (SELECT store_nbr, max(week_units) AS best, min(week_units) AS worst FROM w GROUP BY 1)
SELECT w.store_nbr, iso_year, iso_week, week_units, 'best' AS which FROM w JOIN b USING (store_nbr) WHERE week_units = best
UNION ALL
SELECT w.store_nbr, iso_year, iso_week, week_units, 'worst' FROM w JOIN b USING (store_nbr) WHERE week_units = worst
"""

# --------------------------------------------------------------------------- calendar


def calendar_features_df(sales: DataFrame) -> DataFrame:
    dates = sales.select("date").distinct()
    start = sales.agg(F.min("date")).scalar()
    two_pi = 2 * math.pi
    m = F.month("date")
    doy = F.dayofyear("date")
    wd = weekday("date")
    se = season(m)
    out = dates.select("date", wd.alias("weekday"), m.alias("month"), (wd >= 5).alias("is_weekend"),
                       doy.alias("day_of_year"), se.alias("season"),
                       F.datediff("date", start).alias("days_since_start"))
    cyc = {}
    for name, col, period in [("doy", "day_of_year", 365.25), ("weekday", "weekday", 7.0),
                              ("month", "month", 12.0), ("season", "season", 4.0)]:
        cyc[f"{name}_sin"] = F.sin(F.lit(two_pi) * F.col(col) / period)
        cyc[f"{name}_cos"] = F.cos(F.lit(two_pi) * F.col(col) / period)
    return out.withColumns(cyc)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return calendar_features_df(_sales(spark, root))


CALENDAR_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT date FROM unit_sales),
f AS (SELECT date, (isodow(date) - 1)::INTEGER AS weekday, month(date)::INTEGER AS month,
             isodow(date) >= 6 AS is_weekend, dayofyear(date)::INTEGER AS day_of_year,
             (floor((month(date) % 12) / 3) + 1)::INTEGER AS season,
             (date - (SELECT min(date) FROM unit_sales))::INTEGER AS days_since_start FROM d)
SELECT *, sin(2 * pi() * day_of_year / 365.25) AS doy_sin, cos(2 * pi() * day_of_year / 365.25) AS doy_cos,
       sin(2 * pi() * weekday / 7.0) AS weekday_sin, cos(2 * pi() * weekday / 7.0) AS weekday_cos,
       sin(2 * pi() * month / 12.0) AS month_sin, cos(2 * pi() * month / 12.0) AS month_cos,
       sin(2 * pi() * season / 4.0) AS season_sin, cos(2 * pi() * season / 4.0) AS season_cos
FROM f
"""

# US federal holidays: fixed dates (month, day) and the Monday/Thursday rules.
FIXED_HOLIDAYS = [("New Year's Day", 1, 1), ("Independence Day", 7, 4), ("Veterans Day", 11, 11),
                  ("Christmas", 12, 25)]
# (name, month, weekday with Monday = 0, first and last day of the month it may fall on)
FLOATING_HOLIDAYS = [("Martin Luther King Jr. Day", 1, 0, 15, 21), ("Washington's Birthday", 2, 0, 15, 21),
                     ("Memorial Day", 5, 0, 25, 31), ("Labor Day", 9, 0, 1, 7), ("Columbus Day", 10, 0, 8, 14),
                     ("Thanksgiving", 11, 3, 22, 28)]


def holiday_name(date_col: str = "date") -> Column:
    """Name of the US federal holiday on the date, ' (observed)' on observed weekdays, else NULL."""
    d = F.col(date_col)
    wd = weekday(date_col)

    def fixed_on(day: Column):
        expr = None
        for name, mon, dom in FIXED_HOLIDAYS:
            cond = (F.month(day) == mon) & (F.dayofmonth(day) == dom)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr

    name = None
    for hname, mon, dom in FIXED_HOLIDAYS:
        cond = (F.month(d) == mon) & (F.dayofmonth(d) == dom)
        name = F.when(cond, F.lit(hname)) if name is None else name.when(cond, F.lit(hname))
    for hname, mon, wday, lo, hi in FLOATING_HOLIDAYS:
        cond = (F.month(d) == mon) & (wd == wday) & F.dayofmonth(d).between(lo, hi)
        name = name.when(cond, F.lit(hname))
    observed_fri = F.concat(fixed_on(F.date_add(d, 1)), F.lit(" (observed)"))
    observed_mon = F.concat(fixed_on(F.date_sub(d, 1)), F.lit(" (observed)"))
    return F.coalesce(name.otherwise(F.lit(None)), F.when(wd == 4, observed_fri), F.when(wd == 0, observed_mon))


def holiday_flag_df(sales: DataFrame) -> DataFrame:
    dates = sales.select("date").distinct()
    return dates.select("date", holiday_name("date").alias("holiday_name")).select(
        "date", F.col("holiday_name").isNotNull().alias("is_holiday"), "holiday_name")


def holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    return holiday_flag_df(_sales(spark, root))


def _fixed_sql(d):
    return "CASE " + " ".join(f"WHEN month({d}) = {m} AND day({d}) = {dd} THEN '{n.replace(chr(39), chr(39) * 2)}'"
                              for n, m, dd in FIXED_HOLIDAYS) + " END"


HOLIDAY_FLAG_SQL = f"""
WITH d AS (SELECT DISTINCT date FROM unit_sales),
n AS (SELECT date, coalesce(
    CASE {" ".join(f"WHEN month(date) = {m} AND day(date) = {dd} THEN '{n.replace(chr(39), chr(39) * 2)}'" for n, m, dd in FIXED_HOLIDAYS)}
         {" ".join(f"WHEN month(date) = {m} AND isodow(date) = {w + 1} AND day(date) BETWEEN {lo} AND {hi} THEN '{n.replace(chr(39), chr(39) * 2)}'" for n, m, w, lo, hi in FLOATING_HOLIDAYS)}
    END,
    CASE WHEN isodow(date) = 5 THEN ({_fixed_sql("(date + 1)")}) || ' (observed)' END,
    CASE WHEN isodow(date) = 1 THEN ({_fixed_sql("(date - 1)")}) || ' (observed)' END) AS holiday_name FROM d)
SELECT date, holiday_name IS NOT NULL AS is_holiday, holiday_name FROM n
"""

# --------------------------------------------------------------------------- daily series and windows


def series_id() -> Column:
    return F.concat_ws("_", F.col("store_nbr").cast("string"), F.col("item_nbr").cast("string"))


def daily_series_df(sales: DataFrame) -> DataFrame:
    """Units per series and day, with absent days inside each series' span filled with 0.

    Each day also yields the absent days up to the next one. Series are dealt to a fixed number of tasks:
    daily rows compress so well that Spark would judge many of them fit for one task.
    """
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_day = sales.where("date IS NOT NULL").select(series_id().alias("unique_id"), "date", "units") \
        .repartition(tasks, "unique_id").groupBy("unique_id", "date").agg(F.sum("units").cast("double").alias("units"))
    following = F.lead("date").over(Window.partitionBy("unique_id").orderBy("date"))
    days = F.sequence("date", F.coalesce(F.date_sub("__next", 1), "date"))
    return per_day.withColumn("__next", following).select("unique_id", "units", F.posexplode(days).alias("__gap", "date")) \
        .select("unique_id", "date", F.when(F.col("__gap") == 0, F.coalesce("units", F.lit(0.0))).otherwise(0.0).alias("units"))


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    return daily_series_df(_sales(spark, root))


_DAILY_SERIES_SQL = """
WITH p AS (SELECT store_nbr::VARCHAR || '_' || item_nbr::VARCHAR AS unique_id, date, sum(units)::DOUBLE AS units
           FROM unit_sales GROUP BY 1, 2),
s AS (SELECT unique_id, min(date) AS lo, max(date) AS hi FROM p GROUP BY 1),
c AS (SELECT unique_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM s)
SELECT c.unique_id, c.date, coalesce(p.units, 0.0) AS units FROM c LEFT JOIN p USING (unique_id, date)
"""
DAILY_SERIES_SQL = _DAILY_SERIES_SQL


def training_windows_df(series: DataFrame, n_steps: int = 60, horizon: int = 7) -> DataFrame:
    """Windows of ``n_steps`` days ending at ``end_date`` and the next ``horizon`` days' total.

    The series is gap-free, so row frames are day frames.
    """
    w = Window.partitionBy("unique_id").orderBy("date")
    back = w.rowsBetween(-(n_steps - 1), 0)
    ahead = w.rowsBetween(1, horizon)
    staged = series.select("unique_id", F.col("date").alias("end_date"),
                           F.collect_list("units").over(back).alias("window"),
                           F.sum("units").over(ahead).alias("target"),
                           F.count("units").over(ahead).alias("__ahead"))
    return (staged.filter((F.size("window") == n_steps) & (F.col("__ahead") == horizon))
            .select("unique_id", "end_date", "window", "target"))


def training_windows(spark: SparkSession, root: str) -> DataFrame:
    return training_windows_df(daily_series(spark, root))


TRAINING_WINDOWS_SQL = f"""
WITH d AS ({_DAILY_SERIES_SQL}),
w AS (SELECT unique_id, date AS end_date,
             list(units) OVER (PARTITION BY unique_id ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS "window",
             sum(units) OVER (PARTITION BY unique_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS target,
             count(units) OVER (PARTITION BY unique_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS ahead
      FROM d)
SELECT unique_id, end_date, "window", target FROM w WHERE len("window") = 60 AND ahead = 7
"""


def multi_horizon_windows_df(sales: DataFrame, window: int = 30, horizons=(7, 30, 90),
                             min_rows: int = 120) -> DataFrame:
    per_day = (sales.groupBy(series_id().alias("unique_id"), "date")
               .agg(F.sum("units").cast("double").alias("units")))
    longest = max(horizons)
    long_enough = (per_day.groupBy("unique_id").agg(F.count("*").alias("n"))
                   .filter(F.col("n") >= min_rows).select("unique_id"))
    w = Window.partitionBy("unique_id").orderBy("date")
    staged = (per_day.join(long_enough, "unique_id", "left_semi")
              .select("unique_id", F.col("date").alias("end_date"),
                      F.collect_list("units").over(w.rowsBetween(-(window - 1), 0)).alias("window"),
                      F.collect_list("units").over(w.rowsBetween(1, longest)).alias("__next")))
    staged = staged.filter((F.size("window") == window) & (F.size("__next") == longest))
    return staged.select("unique_id", "end_date", "window",
                         *[F.slice("__next", 1, h).alias(f"y_{h}") for h in horizons])


def multi_horizon_windows(spark: SparkSession, root: str) -> DataFrame:
    return multi_horizon_windows_df(_sales(spark, root))


MULTI_HORIZON_WINDOWS_SQL = """
WITH p AS (SELECT store_nbr::VARCHAR || '_' || item_nbr::VARCHAR AS unique_id, date, sum(units)::DOUBLE AS units
           FROM unit_sales GROUP BY 1, 2),
k AS (SELECT unique_id FROM p GROUP BY 1 HAVING count(*) >= 120),
w AS (SELECT unique_id, date AS end_date,
        list(units) OVER (PARTITION BY unique_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS "window",
        list(units) OVER (PARTITION BY unique_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 90 FOLLOWING) AS nxt
      FROM p WHERE unique_id IN (SELECT unique_id FROM k))
SELECT unique_id, end_date, "window", nxt[1:7] AS y_7, nxt[1:30] AS y_30, nxt AS y_90
FROM w WHERE len("window") = 30 AND len(nxt) = 90
"""


def assign_fixed_split(df: DataFrame, date_col: str = "date", val_days: int = 30,
                       test_days: int = 14) -> DataFrame:
    """Test: the last ``test_days + 1`` dates; validation: the ``val_days`` before; train: the rest."""
    last = df.agg(F.max(date_col)).scalar()
    test_start = F.date_sub(last, test_days)
    val_start = F.date_sub(last, test_days + val_days)
    return df.withColumn("split", F.when(F.col(date_col) >= test_start, "test")
                         .when(F.col(date_col) >= val_start, "validation").otherwise("train"))


def split_fixed_df(series: DataFrame) -> DataFrame:
    return assign_fixed_split(series).select("unique_id", "date", "units", "split")


def split_fixed(spark: SparkSession, root: str) -> DataFrame:
    return split_fixed_df(daily_series(spark, root))


SPLIT_FIXED_SQL = f"""
WITH d AS ({_DAILY_SERIES_SQL}), m AS (SELECT max(date) AS m FROM d)
SELECT unique_id, date, units,
       CASE WHEN date >= m - 14 THEN 'test' WHEN date >= m - 44 THEN 'validation' ELSE 'train' END AS split
FROM d, m
"""


def fit_series_bounds(split_rows: DataFrame, value: str = "units") -> DataFrame:
    return (split_rows.filter(F.col("split") == "train").groupBy("unique_id")
            .agg(F.min(value).alias("lo"), F.max(value).alias("hi")))


def scale_with_bounds(df: DataFrame, bounds: DataFrame, value: str = "units", out: str = "units_scaled") -> DataFrame:
    scaled = F.when(F.col("hi") > F.col("lo"), (F.col(value) - F.col("lo")) / (F.col("hi") - F.col("lo"))).otherwise(0.0)
    return df.join(bounds, "unique_id", "left").withColumn(out, scaled).drop("lo", "hi")


def unscale_with_bounds(df: DataFrame, bounds: DataFrame, scaled: str, out: str) -> DataFrame:
    return (df.join(bounds, "unique_id", "left")
            .withColumn(out, F.col("lo") + F.col(scaled) * (F.col("hi") - F.col("lo"))).drop("lo", "hi"))


def scale_per_series_df(series: DataFrame) -> DataFrame:
    rows = split_fixed_df(series)
    return scale_with_bounds(rows, fit_series_bounds(rows)).select("unique_id", "date", "split", "units",
                                                                    "units_scaled")


def scale_per_series(spark: SparkSession, root: str) -> DataFrame:
    return scale_per_series_df(daily_series(spark, root))


SCALE_PER_SERIES_SQL = f"""
WITH s AS ({SPLIT_FIXED_SQL}),
b AS (SELECT unique_id, min(units) AS lo, max(units) AS hi FROM s WHERE split = 'train' GROUP BY 1)
SELECT s.unique_id, s.date, s.split, s.units,
       CASE WHEN b.hi > b.lo THEN (s.units - b.lo) / (b.hi - b.lo) ELSE 0.0 END AS units_scaled
FROM s LEFT JOIN b USING (unique_id)
"""


def sales_trend_df(series: DataFrame) -> DataFrame:
    x = F.datediff("date", F.min("date").over(Window.partitionBy("unique_id"))).cast("double")
    staged = series.select("unique_id", x.alias("x"), F.col("units").alias("y"))
    # Slope from centred sums; a one-day series has no spread in x and gets NULL.
    return staged.groupBy("unique_id").agg(
        F.count("*").alias("n"),
        F.try_divide(F.covar_pop("x", "y"), F.when(F.var_pop("x") > 0, F.var_pop("x"))).alias("slope"),
        F.avg("x").alias("mx"), F.avg("y").alias("my")
    ).select("unique_id", "n", "slope", (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"))


def sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return sales_trend_df(daily_series(spark, root))


SALES_TREND_SQL = f"""
WITH d AS ({_DAILY_SERIES_SQL}),
x AS (SELECT unique_id, (date - min(date) OVER (PARTITION BY unique_id))::DOUBLE AS x, units AS y FROM d)
SELECT unique_id, count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept
FROM x GROUP BY unique_id
"""


def forecast_metrics_df(series: DataFrame, lag_days: int = 7) -> DataFrame:
    """Seasonal-naive forecast (same weekday a week earlier) scored per series on the test period."""
    rows = split_fixed_df(series)
    earlier = series.select("unique_id", F.date_add("date", lag_days).alias("date"), F.col("units").alias("yhat"))
    scored = rows.filter(F.col("split") == "test").join(earlier, ["unique_id", "date"])
    y, yhat = F.col("units"), F.col("yhat")
    e = yhat - y
    w = Window.partitionBy("unique_id")
    scored = scored.withColumn("__my", F.avg(y).over(w))
    den = F.abs(y) + F.abs(yhat)
    return scored.groupBy("unique_id").agg(
        F.count("*").alias("n"), F.avg(e * e).alias("mse"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (1 - F.try_divide(F.sum(e * e), F.when(F.sum((y - F.col("__my")) ** 2) > 0,
                                                F.sum((y - F.col("__my")) ** 2)))).alias("r2"),
        (100 * F.avg(F.when(y != 0, F.abs(e) / F.abs(y)))).alias("mape"),
        (100 * F.avg(F.when(den != 0, 2 * F.abs(e) / den))).alias("smape"),
        F.count_if(y == 0).alias("zero_y_count"),
        F.avg((y - F.col("__my")) ** 2).alias("baseline_mse"))


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return forecast_metrics_df(daily_series(spark, root))


FORECAST_METRICS_SQL = f"""
WITH d AS ({_DAILY_SERIES_SQL}), m AS (SELECT max(date) AS m FROM d),
t AS (SELECT d.unique_id, d.date, d.units AS y, p.units AS yhat FROM d, m
      JOIN d p ON p.unique_id = d.unique_id AND p.date = d.date - 7 WHERE d.date >= m.m - 14),
s AS (SELECT *, avg(y) OVER (PARTITION BY unique_id) AS my FROM t)
SELECT unique_id, count(*) AS n, avg((yhat - y) ^ 2) AS mse, sqrt(avg((yhat - y) ^ 2)) AS rmse,
       avg(abs(yhat - y)) AS mae,
       CASE WHEN sum((y - my) ^ 2) > 0 THEN 1 - sum((yhat - y) ^ 2) / sum((y - my) ^ 2) END AS r2,
       100 * avg(CASE WHEN y <> 0 THEN abs(yhat - y) / abs(y) END) AS mape,
       100 * avg(CASE WHEN abs(y) + abs(yhat) <> 0 THEN 2 * abs(yhat - y) / (abs(y) + abs(yhat)) END) AS smape,
       count(*) FILTER (WHERE y = 0) AS zero_y_count, avg((y - my) ^ 2) AS baseline_mse
FROM s GROUP BY unique_id
"""

# --------------------------------------------------------------------------- regression of units on weather


def regression_design(sales: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Rows of selling series with converted temperature, precipitation and a weekend flag."""
    joined = load_sales_weather_df(remove_zero_sales_df(sales), stations, weather)
    return (joined.select("date", "store_nbr", "item_nbr", "units",
                          convert_numeric("tavg").alias("tavg"),
                          convert_numeric("preciptotal").alias("preciptotal"),
                          F.when(weekday("date") >= 5, 1.0).otherwise(0.0).alias("is_weekend"))
            .dropna(subset=["tavg", "preciptotal"]))


def _design(spark, root):
    return regression_design(_sales(spark, root), read_table(spark, root, "store_stations"), _weather(spark, root))


def _terms_frame(spark: SparkSession, columns: list[str], rows: list[tuple]) -> DataFrame:
    from pyspark.sql import types as T
    fields = [T.StructField("term", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in columns]
    return spark.createDataFrame(rows, T.StructType(fields))


def _none_or_float(v):
    return None if v is None or not np.isfinite(v) else float(v)


def ols_units_weather(spark: SparkSession, root: str) -> DataFrame:
    stats = linear.gram_statistics(_design(spark, root), REGRESSION_TERMS[1:], "units")
    coef = linear.ols(stats)
    rows = [(t, None if coef is None else _none_or_float(coef[i])) for i, t in enumerate(REGRESSION_TERMS)]
    return _terms_frame(spark, ["coefficient"], rows)


def ridge_units_weather(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    stats = linear.gram_statistics(_design(spark, root), REGRESSION_TERMS[1:], "units")
    coef = linear.ridge(stats, alpha)
    return _terms_frame(spark, ["coefficient"], [(t, _none_or_float(coef[i])) for i, t in enumerate(REGRESSION_TERMS)])


def gd_units_weather(spark: SparkSession, root: str, lr: float = 0.01, steps: int = 1000) -> DataFrame:
    stats, _, _ = linear.standardized(linear.gram_statistics(_design(spark, root), REGRESSION_TERMS[1:], "units"))
    w, _ = linear.gradient_descent(stats, lr, steps)
    mse, _ = linear.mse_and_gradient(stats, w)
    return _terms_frame(spark, ["weight", "final_mse"],
                        [(t, _none_or_float(w[i]), _none_or_float(mse)) for i, t in enumerate(REGRESSION_TERMS)])


def mse_gradient_at_ones(spark: SparkSession, root: str) -> DataFrame:
    stats, _, _ = linear.standardized(linear.gram_statistics(_design(spark, root), REGRESSION_TERMS[1:], "units"))
    mse, grad = linear.mse_and_gradient(stats, np.ones(len(REGRESSION_TERMS)))
    return _terms_frame(spark, ["gradient", "mse"],
                        [(t, _none_or_float(grad[i]), _none_or_float(mse)) for i, t in enumerate(REGRESSION_TERMS)])


# --------------------------------------------------------------------------- duplicates


def duplicate_rows_df(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        counts = df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            df.distinct().agg(F.count("*")).scalar().alias("distinct_count"))
        counts = counts.withColumn("duplicate_count", F.col("row_count") - F.col("distinct_count"))
        out = counts if out is None else out.unionByName(counts)
    return out


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows_df({n: read_table(spark, root, n)
                              for n in ("unit_sales", "station_weather", "chat_user_updates")})


DUPLICATE_ROWS_SQL = """
SELECT 'unit_sales' AS table_name, (SELECT count(*) FROM unit_sales) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_sales)) AS distinct_count,
       (SELECT count(*) FROM unit_sales) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unit_sales)) AS duplicate_count
UNION ALL
SELECT 'station_weather', (SELECT count(*) FROM station_weather),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM station_weather)),
       (SELECT count(*) FROM station_weather) - (SELECT count(*) FROM (SELECT DISTINCT * FROM station_weather))
UNION ALL
SELECT 'chat_user_updates', (SELECT count(*) FROM chat_user_updates),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_user_updates)),
       (SELECT count(*) FROM chat_user_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_user_updates))
"""

# --------------------------------------------------------------------------- full preparation pipeline


def forecast_prep_df(sales: DataFrame, stations: DataFrame, weather: DataFrame) -> DataFrame:
    """Cleaned, feature-complete daily table for forecasting.

    Weather is converted, de-duplicated, imputed and interpolated per station-day,
    enriched with rolling means, derived features and frequent weather-code flags,
    and only then joined to de-duplicated sales of series that sell.  Calendar and
    holiday features are computed on the distinct dates and joined by date.
    """
    days = station_days(weather)
    days = interpolate_by_position(days, ["station_nbr"], "date", "tavg", "tavg")
    days = impute_by_group_mean(days, ["station_nbr"], ["tmax", "tmin", "dewpoint"])
    days = previous_rows_mean(days, ["station_nbr"], "date", "tavg", 3, "tavg_prev3")
    days = previous_rows_mean(days, ["station_nbr"], "date", "preciptotal", 3, "preciptotal_prev3")
    days = days.withColumns({
        "temp_range": F.col("tmax") - F.col("tmin"),
        "heavy_rain": (F.col("preciptotal") > 0.5).cast("int"),
        "comfort": F.col("tavg") - 0.55 * (1 - F.col("dewpoint") / 100) * (F.col("tavg") - 58) - 0.35 * F.col("avgspeed"),
        "daylight_minutes": (hhmm_minutes("sunset") - hhmm_minutes("sunrise")).cast("double"),
    })
    codes = weather_code_flags_df(weather)
    # Weather codes are a short fixed vocabulary; the cap guards the pivot's width.
    code_rows = codes.select("code").distinct().limit(MAX_WEATHER_CODES + 1).collect()
    if len(code_rows) > MAX_WEATHER_CODES:
        raise ValueError("too many distinct weather codes to pivot into columns")
    code_list = sorted(r[0] for r in code_rows)
    flags = (codes.groupBy("station_nbr", "date").pivot("code", code_list).agg(F.lit(1))
             .na.fill(0, subset=code_list) if code_list else None)
    if flags is not None:
        days = days.join(flags.withColumnsRenamed({c: f"code_{c}" for c in code_list}), ["station_nbr", "date"], "left")
        days = days.na.fill(0, subset=[f"code_{c}" for c in code_list])
    clean_sales = remove_zero_sales_df(sales.dropDuplicates(["date", "store_nbr", "item_nbr"]))
    joined = clean_sales.join(stations, "store_nbr").join(days.drop("codesum"), ["station_nbr", "date"])
    calendar = calendar_features_df(sales).join(holiday_flag_df(sales), "date")
    ranks = sales_rank_df(clean_sales).select(*SERIES_KEYS, "series_mean", "store_rank", "item_rank")
    return (joined.join(calendar, "date").join(ranks, SERIES_KEYS)
            .withColumn("unique_id", series_id()))


def forecast_prep(spark: SparkSession, root: str) -> DataFrame:
    return forecast_prep_df(_sales(spark, root), read_table(spark, root, "store_stations"), _weather(spark, root))


def forecast_prep_to(spark: SparkSession, root: str, out: str) -> str:
    """Write the prepared table, partitioned by month, for the forecasting jobs."""
    path = os.path.join(out, "forecast_prep")
    (forecast_prep(spark, root).withColumn("month_start", F.trunc("date", "month"))
     .write.mode("overwrite").partitionBy("month_start").parquet(path))
    return path


def rain_event_study_df(sales: DataFrame, stations: DataFrame, weather: DataFrame, days: int = 3) -> DataFrame:
    """Mean units of each item from ``days`` before to ``days`` after heavy rain, against its usual units."""
    series = daily_series_df(remove_zero_sales_df(sales)).select(
        F.split_part("unique_id", F.lit("_"), F.lit(1)).cast("long").alias("store_nbr"),
        F.split_part("unique_id", F.lit("_"), F.lit(2)).cast("int").alias("item_nbr"), "date", "units")
    usual = series.groupBy("item_nbr").agg(F.avg("units").alias("usual_units"))
    # Series of one item at one station meet the same events, so their days are summed before the join.
    totals = series.join(stations, "store_nbr").groupBy("station_nbr", "item_nbr", "date").agg(
        F.sum("units").alias("units"), F.count("*").alias("n"))
    events = weather_features_df(weather).where("heavy_rain").select("station_nbr", "date").distinct() \
        .withColumn("offset", F.explode(F.sequence(F.lit(-days), F.lit(days)))) \
        .select("station_nbr", "offset", F.date_add("date", F.col("offset")).alias("date"))
    means = totals.join(events, ["station_nbr", "date"]).groupBy("item_nbr", "offset").agg(
        F.sum("n").alias("n"), (F.sum("units") / F.sum("n")).alias("mean_units"))
    return means.join(usual, "item_nbr").select("item_nbr", "offset", "n", "mean_units", "usual_units",
                                                (F.col("mean_units") / F.col("usual_units")).alias("lift"))


def rain_event_study(spark: SparkSession, root: str) -> DataFrame:
    return rain_event_study_df(_sales(spark, root), read_table(spark, root, "store_stations"), _weather(spark, root))


RAIN_EVENT_STUDY_SQL = f"""
WITH d AS ({_DAILY_SERIES_SQL}),
s AS (SELECT split_part(unique_id, '_', 1)::BIGINT AS store_nbr, split_part(unique_id, '_', 2)::INTEGER AS item_nbr, date, units
      FROM d WHERE unique_id IN (SELECT unique_id FROM d GROUP BY 1 HAVING sum(units) > 0)),
e AS (SELECT DISTINCT station_nbr, date FROM ({WEATHER_FEATURES_SQL}) WHERE heavy_rain),
u AS (SELECT item_nbr, avg(units) AS usual_units FROM s GROUP BY 1)
SELECT s.item_nbr, (s.date - e.date)::INTEGER AS "offset", count(*) AS n, avg(s.units) AS mean_units, any_value(u.usual_units) AS usual_units,
       avg(s.units) / any_value(u.usual_units) AS lift
FROM s JOIN store_stations m USING (store_nbr) JOIN e ON e.station_nbr = m.station_nbr AND s.date - e.date BETWEEN -3 AND 3
JOIN u ON u.item_nbr = s.item_nbr GROUP BY 1, 2
"""
