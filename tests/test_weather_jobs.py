"""Tests for weather job outputs and weather jobs with no SQL equivalent."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from rainfare.functions.hashing import assign_subset
from rainfare.plans.stations.coordinates import station_geocode_export
from rainfare.plans.weather import sql
from rainfare.plans.weather.files import weather_csv_export, weather_csv_load
from rainfare.plans.weather.forecast import (
    forecast_rain,
    rain_forecast_thresholds,
    rain_tomorrow_classifier,
)
from rainfare.plans.weather.observations import read_climates, read_observations
from rainfare.plans.weather.preparation import weather_prepare
from rainfare.plans.weather.rain import rain_rate_by_rainfall_bin
from rainfare.plans.weather.study import weather_study_from_csv
from rainfare.sources.tables import WEATHER_OBS
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
)
from tests.tables import is_test, write_tables


def test_rain_rate_query_prunes_columns_and_pushes_down_filters(spark, small_dir):
    plan = get_physical_plan(rain_rate_by_rainfall_bin(spark, small_dir))
    assert (
        "ReadSchema: struct<obs_id:bigint,rainfall:double,rain_tomorrow:string>" in plan
    )
    assert "LessThan(rainfall,188.0)" in plan and "IsNotNull(rain_tomorrow)" in plan


def test_prepare_rerun_overwrites_both_subsets_and_preserves_other_files(
    spark, small_dir, tmp_path
):
    output_dir = tmp_path / "out"
    weather_prepare(spark, small_dir, str(output_dir))
    assert list(pd.read_parquet(output_dir / "prepared/subset=test").columns) == [
        *WEATHER_OBS.names,
        "climate",
    ]
    (output_dir / "notes.txt").write_text("kept")

    train_key = next(key for key in range(10) if not is_test(key))
    single_row_dir = write_tables(
        tmp_path / "data", weather_obs=[{"obs_id": train_key, "rain_tomorrow": "No"}]
    )
    assert collect_rows(
        weather_prepare(spark, single_row_dir, str(output_dir)).select(
            "obs_id", "subset"
        )
    ) == [(train_key, "train")]
    assert (output_dir / "notes.txt").read_text() == "kept"


def test_study_from_csv_export_matches_source_table_results(spark, small_dir, tmp_path):
    weather_csv_export(spark, small_dir, str(tmp_path))
    stations_df = station_geocode_export(spark, small_dir, str(tmp_path))
    csv_dir, coords_dir, output_dir = (
        str(tmp_path / name) for name in ("observations", "coordinates", "study")
    )
    assert_matches_sql(
        weather_csv_load(spark, csv_dir), sql.WEATHER_CSV_EXPORT, small_dir
    )

    # The CSV export stores empty strings as nulls, so compare against the exported data.
    exported_dir = write_tables(
        tmp_path / "exported",
        weather_obs=run_sql(sql.WEATHER_CSV_EXPORT, small_dir).to_pylist(),
        station_climates=run_sql("FROM station_climates", small_dir).to_pylist(),
    )
    result = weather_study_from_csv(spark, csv_dir, coords_dir, small_dir, output_dir)
    assert_matches_sql(
        result,
        f"SELECT {', '.join(result.columns)} FROM ({sql.RAIN_RATE_BY_RAINFALL_BIN})",
        exported_dir,
    )
    for name, reference_sql in {
        "column_profile": sql.WEATHER_PROFILE_REPORT,
        "cloud_values": sql.CLOUD_VALUE_COUNTS,
        "densities": sql.CLIMATE_DENSITY_CURVES,
        "clouds_by_climate": sql.CLIMATE_CLOUD_COUNTS,
        "rain_transitions": sql.RAIN_TRANSITION_TABLES,
        "rainfall_percentiles": sql.RAINFALL_TRIM_REPORT,
    }.items():
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/{name}"), reference_sql, exported_dir
        )
    assert pd.read_parquet(f"{output_dir}/duplicates").n_duplicates[0] > 0
    points_df = spark.read.parquet(f"{output_dir}/map_points")
    assert_same_rows(
        points_df.select("station", "lat", "lon"), stations_df.drop("search_text")
    )


def test_forecast_outperforms_base_rate_on_test_set(spark, medium_dir):
    predictions = rain_tomorrow_classifier(spark, medium_dir).toArrow().to_pandas()
    actual_rain = predictions.rained == 1
    roc_auc = (
        predictions.rain_probability.rank()[actual_rain].mean()
        - (actual_rain.sum() + 1) / 2
    ) / (~actual_rain).sum()
    assert roc_auc >= 0.78

    def log_loss(probability):
        return -np.mean(
            np.where(actual_rain, np.log(probability), np.log(1 - probability))
        )

    base_rate = run_sql(f"SELECT avg(rain_tomorrow) FROM {sql.TRAIN}", medium_dir)[0][
        0
    ].as_py()
    assert log_loss(predictions.rain_probability) < log_loss(base_rate)


def test_forecast_thresholds_report_confusion_matrix_and_metrics(spark, small_dir):
    predictions = rain_tomorrow_classifier(spark, small_dir).toArrow().to_pandas()
    y_true = predictions.rained == 1
    rows = sorted(rain_forecast_thresholds(spark, small_dir).collect())
    assert [row.threshold for row in rows] == [step / 20 for step in range(20)]
    for row in rows:
        y_pred = predictions.rain_probability >= row.threshold
        assert row[1:5] == (
            (y_pred & y_true).sum(),
            (y_pred & ~y_true).sum(),
            (~y_pred & y_true).sum(),
            (~y_pred & ~y_true).sum(),
        )
        assert (row.recall, row.false_positive_rate) == pytest.approx(
            (y_pred[y_true].mean(), y_pred[~y_true].mean())
        )
        assert row.precision == (
            pytest.approx(y_true[y_pred].mean()) if y_pred.any() else None
        )


def test_forecast_scores_each_test_id_once_without_label_leakage(spark, awkward_dir):
    obs_df = read_observations(spark, awkward_dir)
    climates_df = read_climates(spark, awkward_dir)
    predictions = forecast_rain(obs_df, climates_df).collect()
    test_labels_sql = f"SELECT DISTINCT obs_id, rain_tomorrow FROM {sql.EXAMPLES} WHERE subset = 'test' AND rain_tomorrow >= 0"
    assert_same_rows(
        [row[:2] for row in predictions],
        collect_rows(run_sql(test_labels_sql, awkward_dir)),
    )
    assert all(0 <= row.rain_probability <= 1 for row in predictions)

    is_test_negative = (assign_subset("obs_id") == "test") & (
        col("rain_tomorrow") == "No"
    )
    relabeled_df = obs_df.withColumn(
        "rain_tomorrow", when(is_test_negative, "Yes").otherwise(col("rain_tomorrow"))
    )
    assert_same_rows(
        forecast_rain(relabeled_df, climates_df).drop("rained"),
        [(row[0], row[2]) for row in predictions],
    )


@pytest.mark.parametrize(("dry_train_days", "probability"), [(0, 0.5), (8, 0.1)])
def test_forecast_falls_back_to_constant_for_single_class(
    spark, tmp_path, dry_train_days, probability
):
    keys = [key for key in range(50) if not is_test(key)][:dry_train_days] + [
        next(filter(is_test, range(50)))
    ]
    data_dir = write_tables(
        tmp_path, weather_obs=[{"obs_id": key, "rain_tomorrow": "No"} for key in keys]
    )
    assert_same_rows(
        rain_tomorrow_classifier(spark, data_dir), [(keys[-1], 0, probability)]
    )
