import datetime as dt

import numpy as np
import pytest

from tessera.plans import horizon_forecast as horizons
from tessera.sources.tables import SCHEMAS
from tests.oracle import rows_of_sql

START = dt.date(2012, 1, 1)


def sales(spark, series):
    rows = [(START + dt.timedelta(days=i), 1, item, int(v)) for item, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMAS["unit_sales"])


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_error_floor_and_rows(spark, request, which):
    root = request.getfixturevalue(which)
    rows = horizons.multi_horizon_forecast(spark, root).toPandas()
    learnable = rows_of_sql(root, """
        WITH p AS (SELECT store_nbr, item_nbr, date, sum(units) AS u FROM unit_sales GROUP BY ALL),
        r AS (SELECT *, row_number() OVER (PARTITION BY store_nbr, item_nbr ORDER BY date DESC) AS back,
                     count(*) OVER (PARTITION BY store_nbr, item_nbr) AS n FROM p)
        SELECT avg(u), (SELECT count(*) FROM (SELECT DISTINCT store_nbr, item_nbr FROM r WHERE n >= 120)) FROM r WHERE back > 90 OR n < 120""")
    mean, series = learnable[0]
    for h in (7, 30, 90):
        part = rows[rows.horizon == h]
        assert len(part) == h * series and np.isfinite(part.prediction).all()
        assert ((part.actual - part.prediction) ** 2).mean() <= ((part.actual - mean) ** 2).mean() / 2


def test_last_values_are_never_learned(spark):
    rng = np.random.default_rng(1)
    before = {i: rng.integers(0, 9, 300) for i in range(4)} | {9: rng.integers(0, 9, 125)}
    weights, forecasts = [], []
    for after in (0, 1000):
        changed = {i: np.append(v[:-90], v[-90:] + after) for i, v in before.items()}
        series = horizons.series_values(sales(spark, changed))
        weights.append(horizons.fit_horizons(series))
        forecasts.append(sorted((r["unique_id"], r["horizon"], r["step"], r["end_date"], r["prediction"])
                                for r in horizons.forecast_horizons(series, weights[-1]).collect()))
    assert all((weights[0][h] == weights[1][h]).all() for h in horizons.HORIZONS)
    assert forecasts[0] == forecasts[1] and len(forecasts[0]) == 5 * 127
    assert {f[3] for f in forecasts[0] if f[0] == "1_9"} == {START + dt.timedelta(days=34)}


def test_short_series_alone_are_forecast_by_their_mean(spark):
    series = horizons.series_values(sales(spark, {1: [4] * 119, 2: [1, 3] * 60}))
    found = horizons.forecast_horizons(series, horizons.fit_horizons(series)).collect()
    assert {r["unique_id"] for r in found} == {"1_2"} and {r["prediction"] for r in found} == {2.0}
