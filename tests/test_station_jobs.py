"""Tests for station job outputs and station jobs with no SQL equivalent. All place names are fictional."""

import pandas as pd
from pyspark.sql.functions import col, expr

from rainfare.plans.stations import sql
from rainfare.plans.stations.coordinates import (
    geocode_free_text,
    read_coordinates,
    station_coords_refresh,
    station_geocode_export,
    station_map_points,
)
from rainfare.plans.stations.lookups import assign_climates, station_climate_assignment
from rainfare.plans.weather.observations import (
    CLIMATES,
    read_climates,
    read_observations,
)
from rainfare.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import add_file, to_arrow_table, write_tables


def _make_place(place_id: int, search_text: str, match_rank: int = 1) -> dict:
    return {
        "place_id": place_id,
        "search_text": search_text,
        "match_rank": match_rank,
        "lat": -place_id,
        "lon": 140,
    }


def _make_observations(*stations: str | None) -> list[dict]:
    return [
        {"obs_id": i, "station": station, "rain_tomorrow": "No"}
        for i, station in enumerate(stations)
    ]


def test_geocode_export_round_trips_and_reports_unmatched_stations(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        geocoded_df = station_geocode_export(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        read_coordinates(spark, str(tmp_path / "coordinates")),
        geocoded_df.drop("search_text"),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "not_found")),
        geocoded_df.where("lon IS NULL").drop("lat", "lon"),
    )


def test_map_points_join_observation_counts_on_station_name(spark, tmp_path):
    (tmp_path / "saved.csv").write_text(
        "station,lat,lon\nRare,-10,130\nCommon,-40,Infinity\nSilent,,\n"
    )
    data_dir = write_tables(
        tmp_path / "data",
        weather_obs=_make_observations("Rare", "Common", "Common", "Unsaved"),
        station_climates=[{"station": "Rare", "climate": "Arid"}],
    )
    extent = (-45.0, -5.0, 125.0, 135.0)
    assert_same_rows(
        station_map_points(spark, str(tmp_path / "saved.csv"), data_dir),
        [
            ("Rare", -10.0, 130.0, 1, "Arid", *extent),
            ("Common", -40.0, None, 2, None, *extent),
            ("Silent", None, None, 0, None, *extent),
        ],
    )


def test_coords_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    station_coords_refresh(spark, awkward_dir, str(tmp_path))
    initial_count = len(pd.read_parquet(tmp_path / "station_coords"))
    rerun_df = station_coords_refresh(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rerun_df, sql.STATION_COORDS_REFRESH, awkward_dir)
    assert len(pd.read_parquet(tmp_path / "station_coords")) == initial_count


def test_coords_refresh_geocodes_only_unresolved_stations(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    write_tables(
        data_dir,
        weather_obs=_make_observations("Tarvo", "Velm"),
        gazetteer=[_make_place(1, "Tarvo, Australia", 2)],
    )
    station_coords_refresh(spark, str(data_dir), output_dir)
    add_file(
        data_dir,
        "gazetteer",
        to_arrow_table(
            "gazetteer",
            [_make_place(2, "Tarvo, Australia"), _make_place(3, "Velm, Australia")],
        ),
    )
    expected = [("Tarvo", -1.0, 140.0, "inserted"), ("Velm", -3.0, 140.0, "inserted")]
    assert_same_rows(station_coords_refresh(spark, str(data_dir), output_dir), expected)


def test_coords_refresh_applies_source_table_corrections(spark, tmp_path):
    def run_refresh(subdir, *coords):
        source_rows = [dict(zip(("station", "lat", "lon"), coord)) for coord in coords]
        places = [_make_place(1, "Velm, Australia"), _make_place(2, "Sorn, Australia")]
        data_dir = write_tables(
            tmp_path / subdir,
            station_coords=source_rows,
            weather_obs=_make_observations("Velm"),
            gazetteer=places,
        )
        return station_coords_refresh(spark, data_dir, str(tmp_path / "out"))

    run_refresh("before", ("Tarvo", -30, 140), ("Sorn", -9, 120), ("Gone", -5, 150))
    result = run_refresh(
        "after", ("Tarvo", -12, 130), ("Velm", -20, 135), ("Sorn", None, None)
    )
    expected = [
        ("Tarvo", -12.0, 130.0, "kept"),
        ("Velm", -20.0, 135.0, "kept"),
        ("Sorn", -2.0, 140.0, "updated"),
    ]
    assert_same_rows(result, expected)


def test_free_text_geocoding_selects_best_match(spark, tmp_path):
    gazetteer = [
        _make_place(1, "Tarvo, Australia", match_rank=3),
        _make_place(2, "Tarvo, Australia", match_rank=2),
        _make_place(3, "Tarvo, Elsewhere"),
        _make_place(4, "MOUNT VELM CREEK, AUSTRALIA"),
        _make_place(5, "Pt. Orrin, Australia"),
        _make_place(6, "Île Sorn, Australia"),
        _make_place(7, "Tarvo Airport, Australia"),
        _make_place(8, "--, Australia"),
    ]
    expected = {
        "Tarvo": (2, "exact", 2),
        " tarvo ": (2, "spelling", 2),
        "MountVelmCreek": (4, "spelling", 1),
        "ILESORN": (6, "spelling", 1),
        "TARVOAIRPORT": (7, "spelling", 1),
        "MtVelmCreek": (4, "abbreviation", 1),
        "mtvelmck": (4, "abbreviation", 1),
        "PORTORRIN": (5, "abbreviation", 1),
        "TarvoAWS": (2, "locality", 2),
        "PortOrrin, old site": (5, "locality", 1),
        "NorthTarvo": (None, None, 0),
        "Tarva": (None, None, 0),
        "??": (None, None, 0),
    }
    data_dir = write_tables(
        tmp_path,
        weather_obs=_make_observations(*expected, *expected, None),
        gazetteer=gazetteer,
    )
    geocoded_df = geocode_free_text(spark, data_dir).select(
        "station", "place_id", "match_kind", "n_candidates"
    )
    assert_same_rows(geocoded_df, [(name, *match) for name, match in expected.items()])


def test_inexact_free_text_matches_are_close_to_stored_coordinates(spark, medium_dir):
    inexact_matches = (
        geocode_free_text(spark, medium_dir)
        .where("match_kind != 'exact'")
        .toArrow()
        .to_pandas()
    )
    joined = inexact_matches.merge(
        pd.read_parquet(f"{medium_dir}/station_coords.parquet").dropna(), on="station"
    )
    assert len(joined) >= 10
    assert (
        (joined.lat_x - joined.lat_y).abs() + (joined.lon_x - joined.lon_y).abs() < 0.5
    ).mean() >= 0.9


def test_climate_assignment_is_accurate_on_held_out_stations(spark, medium_dir):
    climates_df = read_climates(spark, medium_dir).where(col("climate").isin(*CLIMATES))
    is_held_out = expr("pmod(xxhash64(station), 3) = 0")
    coords_df = read_table(spark, medium_dir, "station_coords")
    assigned_df = assign_climates(
        read_observations(spark, medium_dir), coords_df, climates_df.where(~is_held_out)
    )
    predictions = {row.station: row.climate for row in assigned_df.collect()}
    ground_truth = climates_df.where(is_held_out).collect()
    assert sum(
        predictions[row.station] == row.climate for row in ground_truth
    ) >= 0.95 * len(ground_truth)


def test_every_unlabeled_station_is_assigned_a_climate_and_basis(spark, tmp_path):
    known_climates = {
        "A1": "Arid",
        "A2": "Arid",
        "A3": "Arid",
        "T1": "Tropical",
        "T2": "Tropical",
    }
    latitudes = {"A1": -25, "A2": -26, "A3": -27, "T1": -12, "T2": -13, "North": -11}
    data_dir = write_tables(
        tmp_path,
        weather_obs=_make_observations("t1 ", "Unknown", "A1", None),
        station_coords=[
            {"station": name, "lat": lat} for name, lat in latitudes.items()
        ],
        station_climates=[
            {"station": name, "climate": climate}
            for name, climate in known_climates.items()
        ],
    )
    assert_same_rows(
        station_climate_assignment(spark, data_dir).drop("confidence"),
        [
            ("t1 ", "Tropical", "spelling"),
            ("North", "Tropical", "profile"),
            ("Unknown", "Arid", "majority"),
        ],
    )


def test_geocoding_and_climate_assignment_handle_empty_tables(spark, empty_dir):
    assert geocode_free_text(spark, empty_dir).collect() == []
    assert station_climate_assignment(spark, empty_dir).collect() == []
