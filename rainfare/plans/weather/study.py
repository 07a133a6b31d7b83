"""End-to-end pipeline for the weather study."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.operators.profile import count_duplicates, describe_table
from rainfare.plans.stations.coordinates import map_points, read_coordinates
from rainfare.plans.weather.climates import (
    clouds_by_climate,
    estimate_densities_by_climate,
)
from rainfare.plans.weather.observations import (
    KEY_COL,
    filter_labelled,
    read_climates,
    filter_train,
)
from rainfare.plans.weather.preparation import write_prepared_splits
from rainfare.plans.weather.profiling import count_cloud_values
from rainfare.plans.weather.rain import (
    count_rain_by_bin,
    rain_rates,
    rain_transitions,
    describe_rainfall_tail,
)
from rainfare.sources.deliveries import ingest_csv_files
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import WEATHER_OBS


def weather_study_from_csv(
    spark: SparkSession,
    input_dir: str,
    coordinates_csv: str,
    data_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest raw CSV files and compute next-day rain rates by rainfall bin, saving all intermediate results.

    The CSV files are parsed once. All later steps read only the columns they need from the saved Parquet tables.
    Densities and crosstabs use the training rows before rainfall outliers are trimmed; the final table uses the
    trimmed rows.

    Args:
        spark: The Spark session.
        input_dir: Directory of raw observation CSV files.
        coordinates_csv: Path to the station coordinates written by ``station_geocode_export``.
        data_dir: Directory containing the ``station_climates`` table.
        output_dir: Directory for the results. A rerun overwrites each of them.
    """
    output = OutputDirectory(spark, output_dir, "weather_study_from_csv")
    climates_df = read_climates(spark, data_dir)
    obs_df = ingest_csv_files(input_dir, output, WEATHER_OBS, required=[KEY_COL]).rows
    train_df = filter_train(write_prepared_splits(obs_df, climates_df, output))
    saved_tables = output.save_all(
        duplicates=lambda: count_duplicates(obs_df.drop(KEY_COL)),
        column_profile=lambda: describe_table(obs_df.drop(KEY_COL)),
        cloud_values=lambda: count_cloud_values(filter_labelled(obs_df)),
        map_points=lambda: map_points(
            read_coordinates(spark, coordinates_csv), obs_df, climates_df
        ),
        densities=lambda: estimate_densities_by_climate(train_df),
        clouds_by_climate=lambda: clouds_by_climate(train_df),
        rain_transitions=lambda: rain_transitions(train_df),
        rainfall_percentiles=lambda: describe_rainfall_tail(train_df),
        rain_rates=lambda: rain_rates(count_rain_by_bin(train_df)),
    )
    return saved_tables["rain_rates"].select(
        "bin_id", "bin_label", "n", "bin_share", "rain_rate"
    )
