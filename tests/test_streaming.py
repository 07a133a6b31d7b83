"""Tests that streaming jobs are independent of arrival order and batching, and recover from failures."""

import os
import time
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from rainfare.jobs import JOBS
from rainfare.sources import tables
from rainfare.sources.folders import OutputDirectory
from rainfare.streaming import sql
from rainfare.streaming.trips import stream_fare_scoring, stream_hourly_demand
from tests.comparison import assert_matches_sql, run_sql
from tests.tables import add_file

STREAM_SOURCE_TABLES = {
    "stream_weather_prepare": "weather_obs",
    "stream_rain_rate_by_bin": "weather_obs",
    "stream_station_frequency": "weather_obs",
    "stream_weather_monthly_profile": "weather_obs",
    "stream_trip_screening": "trips",
    "stream_hourly_demand": "trips",
    "stream_fare_refit": "trips",
}


def _split_in_half(table: str, data_dir: str) -> list[pa.Table]:
    """Split the table into random halves, so the second contains late data and duplicates of rows in the first."""
    rows = run_sql(f"FROM {table}", data_dir)
    return [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(5).permutation(len(rows)), 2
        )
    ]


def _crash_after_first_write(
    job, spark, data_dir: Path, output_dir: Path, monkeypatch
) -> None:
    """Run the job and inject a failure after it writes a micro-batch but before it commits that batch."""
    original_save = OutputDirectory.save

    def save_and_crash(*args, **kwargs):
        original_save(*args, **kwargs)
        raise RuntimeError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(OutputDirectory, "save", save_and_crash)
        job(spark, str(data_dir), str(output_dir))


@pytest.mark.parametrize(("name", "table"), STREAM_SOURCE_TABLES.items())
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, name, table
):
    job = JOBS[name]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    for lookup_table in ("station_coords", "station_climates"):
        add_file(data_dir, lookup_table, run_sql(f"FROM {lookup_table}", awkward_dir))
    early_rows, late_rows = _split_in_half(table, awkward_dir)
    reference_sql = getattr(sql, name.upper())

    add_file(data_dir, table, early_rows)
    assert_matches_sql(
        job(spark, str(data_dir), str(output_dir)), reference_sql, str(data_dir)
    )
    add_file(data_dir, table, late_rows)
    _crash_after_first_write(job, spark, data_dir, output_dir, monkeypatch)
    assert_matches_sql(
        job(spark, str(data_dir), str(output_dir)), reference_sql, awkward_dir
    )


def test_scoring_resumes_with_initial_model_and_scores_each_trip_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    early_rows, late_rows = _split_in_half("trips", awkward_dir)
    add_file(data_dir, "trips", early_rows)
    stream_fare_scoring(spark, str(data_dir), str(output_dir))
    initial_model = pd.read_parquet(output_dir / "model")

    add_file(data_dir, "trips", late_rows)
    _crash_after_first_write(
        stream_fare_scoring, spark, data_dir, output_dir, monkeypatch
    )
    daily_metrics = (
        stream_fare_scoring(spark, str(data_dir), str(output_dir)).toArrow().to_pandas()
    )
    predictions = pd.read_parquet(output_dir / "predictions")
    assert pd.read_parquet(output_dir / "model").equals(initial_model)
    assert predictions.trip_key.is_unique
    assert (
        len(predictions)
        == daily_metrics.n.sum()
        == sum(run_sql(sql.STREAM_FARE_SCORING, awkward_dir)["n"].to_pylist())
    )
    assert (daily_metrics.mae * daily_metrics.n).sum() == pytest.approx(
        predictions.residual.abs().sum()
    )


@pytest.mark.parametrize("name", ["stream_rain_rate_by_bin", "stream_hourly_demand"])
def test_stream_starts_with_empty_source_directory(spark, empty_dir, tmp_path, name):
    (tmp_path / f"{STREAM_SOURCE_TABLES[name]}.parquet").mkdir()
    assert_matches_sql(
        JOBS[name](spark, str(tmp_path)), getattr(sql, name.upper()), empty_dir
    )


def test_single_run_processes_multiple_batches_regardless_of_file_age(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    early_rows, late_rows = _split_in_half("trips", awkward_dir)
    add_file(data_dir, "trips", early_rows)
    stream_hourly_demand(spark, str(data_dir), str(output_dir))

    one_year_ago = time.time() - 365 * 86_400
    for chunk in (late_rows[:100], late_rows[100:]):
        os.utime(add_file(data_dir, "trips", chunk), (one_year_ago, one_year_ago))
    assert_matches_sql(
        stream_hourly_demand(spark, str(data_dir), str(output_dir)),
        sql.STREAM_HOURLY_DEMAND,
        awkward_dir,
    )
    assert pd.read_parquet(output_dir / "hourly_demand").batch.nunique() == 3


def _append_partitions(
    spark, data_dir: Path, table: str, rows: pa.Table, partition_col: str, arrival: int
) -> None:
    rows = (
        spark.createDataFrame(rows, tables.SCHEMAS[table])
        .selectExpr("*", f"{arrival} AS arrival")
        .coalesce(1)
    )
    rows.write.parquet(
        str(data_dir / f"{table}.parquet"), mode="append", partitionBy=partition_col
    )


@pytest.mark.parametrize("column", ["arrival", "passenger_count"])
def test_stream_discovers_new_partitions_on_extra_or_schema_column(
    spark, awkward_dir, tmp_path, column
):
    for arrival, rows in enumerate(_split_in_half("trips", awkward_dir)):
        _append_partitions(spark, tmp_path, "trips", rows, column, arrival)
        result = JOBS["stream_trip_screening"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert_matches_sql(result, sql.STREAM_TRIP_SCREENING, awkward_dir)


def test_all_streams_read_partitioned_tables_and_share_output_directory(
    spark, awkward_dir, tmp_path
):
    for lookup_table in ("station_coords", "station_climates"):
        add_file(tmp_path, lookup_table, run_sql(f"FROM {lookup_table}", awkward_dir))
    for table in ("weather_obs", "trips"):
        _append_partitions(
            spark, tmp_path, table, run_sql(f"FROM {table}", awkward_dir), "arrival", 0
        )
    for name in (*STREAM_SOURCE_TABLES, "stream_fare_scoring"):
        result = JOBS[name](spark, str(tmp_path), str(tmp_path / "out"))
        assert_matches_sql(result, getattr(sql, name.upper()), awkward_dir)


def test_stream_reads_single_file_table(spark, small_dir):
    assert_matches_sql(
        stream_hourly_demand(spark, small_dir), sql.STREAM_HOURLY_DEMAND, small_dir
    )
