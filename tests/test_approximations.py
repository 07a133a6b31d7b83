"""Check that the approximate jobs stay within their documented error bounds of the exact results."""

import numpy as np
import pytest

from rainfare.plans import sql
from rainfare.plans.audit.counts import approx_distinct_counts
from rainfare.plans.trips.description import (
    approx_trip_boxplots,
    approx_trip_density_curves,
)
from rainfare.plans.trips.sql import VALIDATED_TRIPS, VALID_TRIPS
from rainfare.plans.weather.profiling import approx_weather_percentiles
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _finite_values(table, column):
    values = table[column].cast("double", safe=False).to_numpy()
    return values[np.isfinite(values)]


def _assert_within_rank_error(values, estimate, quantile, rank_error):
    if len(values) == 0:
        assert estimate is None
    else:
        assert np.sum(values < estimate) <= (quantile + rank_error) * len(values) + 1
        assert np.sum(values <= estimate) >= (quantile - rank_error) * len(values) - 1


def test_weather_percentiles(spark, data_dir):
    obs = run_sql("FROM weather_obs", data_dir)
    rows = approx_weather_percentiles(spark, data_dir).collect()
    assert len(rows) == 16 * 8
    for row in rows:
        values = _finite_values(obs, row.measure)
        assert row.n == len(values)
        _assert_within_rank_error(values, row.estimate, row.p, 1e-5)


def test_trip_box_plots(spark, data_dir):
    trips = run_sql(f"FROM {VALIDATED_TRIPS}", data_dir)
    rows = approx_trip_boxplots(spark, data_dir).collect()
    assert len(rows) == 7
    for row in rows:
        values = _finite_values(trips, row.measure)
        assert row.n == len(values)
        for name, quantile in sql.QUARTILES.items():
            _assert_within_rank_error(values, row[name], quantile, 1e-3)
        assert row.n_outliers == sum(
            not row.fence_low <= value <= row.fence_high for value in values
        )


def test_trip_density_curves(spark, data_dir):
    join_keys = ["measure", "passenger_count", "point_no"]
    exact = run_sql(
        sql.densities(VALID_TRIPS, ["fare_amount", "distance"], "passenger_count"),
        data_dir,
    ).to_pandas()
    approx = approx_trip_density_curves(spark, data_dir).toArrow().to_pandas()
    joined = approx.merge(exact, on=join_keys, suffixes=("", "_exact"))
    assert len(joined) == len(approx) == len(exact)
    for _, curve in joined.groupby(join_keys[:2]):
        assert list(curve.n) == list(curve.n_exact)
        assert np.allclose(curve.x, curve.x_exact)
        assert (
            curve.density - curve.density_exact
        ).abs().max() <= 0.01 * curve.density_exact.max()


def test_distinct_counts(spark, data_dir):
    tables = {
        name: run_sql(f"FROM {name}", data_dir).to_pandas()
        for name in ("weather_obs", "trips")
    }
    rows = approx_distinct_counts(spark, data_dir).collect()
    assert len(rows) == 32
    for row in rows:
        column = tables[row.table_name][row.column_name]
        assert row.n_present == column.count()
        assert abs(row.distinct_estimate - column.nunique()) <= 0.05 * column.nunique()
