"""Streaming jobs that prepare and aggregate weather observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rainfare.functions.clock import month_start
from rainfare.functions.expressions import aliased_columns
from rainfare.operators.cleaning import nan_to_null
from rainfare.operators.profile import describe_moments
from rainfare.plans.weather.observations import (
    RAIN_FLAG_COLS,
    KEY_COL,
    MEASURES,
    encode_flags,
    filter_labelled,
    read_climates,
    with_climate,
)
from rainfare.plans.weather.rain import count_rain_by_bin, rain_rates
from rainfare.sources.batch_table import BatchTable
from rainfare.sources.folders import OutputDirectory, checkpointed
from rainfare.sources.tables import (
    STATION_CLIMATES,
    STATION_COORDS,
    read_table,
    create_local_df,
    read_table_stream,
)
from rainfare.streaming.runner import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    run_available_now,
)


def _read_observations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "weather_obs")


def stream_weather_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate labelled observations and append them to ``prepared``, with encoded flags and station climate.

    Duplicates can arrive arbitrarily late, so a streaming ``dropDuplicates`` would need unbounded state. Instead, each
    micro-batch is deduplicated against the ids already in the table, reading only those within the batch's id range.
    """
    output = OutputDirectory(spark, output_dir, "stream_weather_prepare")
    encoded_df = nan_to_null(
        encode_flags(filter_labelled(_read_observations_stream(spark, data_dir)))
    )
    table = BatchTable(
        output,
        "prepared",
        StructType([*encoded_df.schema, STATION_CLIMATES["climate"]]),
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Look up climates and existing ids using only the key columns, so that full rows are shuffled only once.
        keys_df = checkpointed(batch_df.select(KEY_COL, "station").distinct())
        enriched_keys_df = with_climate(
            keys_df, read_climates(batch_df.sparkSession, data_dir)
        ).drop("station")
        new_keys_df = table.unseen(
            enriched_keys_df,
            batch_id,
            KEY_COL,
            *keys_df.selectExpr(f"min({KEY_COL})", f"max({KEY_COL})").first(),
        )
        table.write(
            batch_df.dropDuplicates([KEY_COL]).join(new_keys_df.hint("merge"), KEY_COL),
            batch_id,
        )

    run_available_now(encoded_df, output, append_batch)
    return table.rows().select(
        KEY_COL, "obs_date", "station", "rainfall", *RAIN_FLAG_COLS, "climate"
    )


def stream_rain_rate_by_bin(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``rain_rates`` with the next-day rain rate per rainfall bin over all labelled observations."""
    output = OutputDirectory(spark, output_dir, "stream_rain_rate_by_bin")
    counts_df = count_rain_by_bin(
        encode_flags(filter_labelled(_read_observations_stream(spark, data_dir)))
    )

    def write_rain_rates(batch_df: DataFrame, _batch_id: int) -> None:
        output.save("rain_rates", rain_rates(batch_df).drop("bin_label"))

    run_available_now(
        counts_df,
        output,
        write_rain_rates,
        mode="complete",
        settings=SMALL_STATE_SETTINGS,
    )
    if not output.holds("rain_rates"):
        write_rain_rates(create_local_df(spark, [], counts_df.schema), 0)
    return output.load("rain_rates")


def stream_station_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each station's labelled observation count, date range, coordinates and climate into ``stations``.

    Each micro-batch writes the updated totals for only the stations in that batch.
    """
    output = OutputDirectory(spark, output_dir, "stream_station_frequency")
    totals_df = (
        filter_labelled(_read_observations_stream(spark, data_dir))
        .filter("station IS NOT NULL")
        .groupBy("station")
        .agg(
            *aliased_columns(
                frequency="count(*)",
                first_date="min(obs_date)",
                last_date="max(obs_date)",
            )
        )
    )
    lookup_fields = [
        STATION_COORDS["lat"],
        STATION_COORDS["lon"],
        STATION_CLIMATES["climate"],
    ]
    table = BatchTable(
        output,
        "stations",
        StructType([*totals_df.schema, *lookup_fields]),
        keys=("station",),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        for lookup_table in ("station_coords", "station_climates"):
            batch_df = batch_df.join(
                read_table(batch_df.sparkSession, data_dir, lookup_table),
                "station",
                "left",
            )
        table.write(batch_df, batch_id)

    run_available_now(
        totals_df, output, upsert_batch, mode="update", settings=LARGE_STATE_SETTINGS
    )
    return table.latest()


def stream_weather_monthly_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each measure's missing-value count and range per observation month into ``monthly_profile``."""
    output = OutputDirectory(spark, output_dir, "stream_weather_monthly_profile")
    observations_df = (
        _read_observations_stream(spark, data_dir)
        .filter("obs_date IS NOT NULL")
        .withColumn("month_start", month_start("obs_date"))
    )
    profile_df = describe_moments(observations_df, MEASURES, by=["month_start"])
    table = BatchTable(
        output, "monthly_profile", profile_df.schema, keys=("month_start", "measure")
    )
    run_available_now(
        profile_df, output, table.write, mode="update", settings=SMALL_STATE_SETTINGS
    )
    return table.latest()
