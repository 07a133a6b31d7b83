"""CSV ingestion and export of weather observations."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.operators.cleaning import nan_to_null
from rainfare.plans.weather.observations import KEY_COL, read_observations
from rainfare.sources.csv_fields import COMMON_MISSING_TOKENS
from rainfare.sources.csv_files import read_csv, write_csv
from rainfare.sources.deliveries import infer_column_types, ingest_csv_files
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import WEATHER_OBS, read_table


def weather_csv_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a directory of weather CSV files into a typed table and quarantine invalid lines.

    Common missing-value tokens such as ``nan`` and ``#N/A`` are read as null. Duplicate lines and ids are kept. Writes
    ``delivery``, which holds both the typed and the quarantined rows.
    """
    output = OutputDirectory(spark, output_dir, "weather_csv_load")
    return ingest_csv_files(
        input_dir,
        output,
        WEATHER_OBS,
        required=[KEY_COL],
        missing_tokens=COMMON_MISSING_TOKENS,
    ).rows


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each archived weather file to detect schema drift between files."""
    return infer_column_types(
        read_table(spark, data_dir, "weather_csv_lines"),
        WEATHER_OBS.names,
        by=["file_name"],
    )


def weather_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all observations as CSV files under ``observations``, then read them back and return the result.

    Null, NaN and empty strings are written as empty fields. All other values round-trip unchanged.
    """
    output = OutputDirectory(spark, output_dir, "weather_csv_export")
    path = write_csv(
        nan_to_null(read_observations(spark, data_dir)), output, "observations"
    )
    return read_csv(spark, path, WEATHER_OBS)
