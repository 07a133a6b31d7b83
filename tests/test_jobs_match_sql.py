"""Check that every job with a reference SQL query returns the same rows as that query in DuckDB."""

import importlib

import pytest

from rainfare.jobs import JOBS
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.tables import is_test, make_trip, write_tables


def _get_reference_sql(job_name: str) -> str | None:
    package = JOBS[job_name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), job_name.upper(), None)


REFERENCE_SQL = {name: sql for name in JOBS if (sql := _get_reference_sql(name))}
MAIN_JOBS = [name for name in REFERENCE_SQL if ".steps." not in JOBS[name].__module__]


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    result = JOBS[name](spark, awkward_dir)
    assert_matches_sql(result, REFERENCE_SQL[name], awkward_dir)
    plan = get_physical_plan(result)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", MAIN_JOBS)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(JOBS[name](spark, empty_dir), REFERENCE_SQL[name], empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "weather_impute_by_climate",
        "climate_cloud_counts",
        "pickup_density_cells",
        "stream_weather_prepare",
    ],
)
def test_matches_sql_with_lookups_too_large_to_broadcast(
    spark, awkward_dir, no_broadcasts, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), REFERENCE_SQL[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "fare_ols_fit",
        "fare_feature_table",
        "fare_train_test_metrics",
        "fare_feature_collinearity",
        "fare_cleaning_effect",
        "trip_correlation_matrix",
        "trip_histograms",
        "trip_zscore_outliers",
    ],
)
def test_matches_sql_on_constant_columns(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, trips=[make_trip(key) for key in range(97)])
    assert_matches_sql(JOBS[name](spark, data_dir), REFERENCE_SQL[name], data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "fare_residuals",
        "fare_residual_bands",
        "fare_batch_scoring",
        "fare_feature_table",
        "stream_fare_scoring",
    ],
)
def test_matches_sql_on_empty_training_set(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, trips=[make_trip(key) for key in range(30) if is_test(key)]
    )
    assert_matches_sql(JOBS[name](spark, data_dir), REFERENCE_SQL[name], data_dir)
