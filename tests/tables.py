"""Helpers for building small test tables. All rows and place names are synthetic."""

import hashlib
import math
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rainfare.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

EDGE_CASE_NAMES = (
    "",
    " ",
    "NA",
    "x",
    "TarvoMET",
    "CapeTarvoBay",
    "Tarvo Bay",
    "tarvoÉtang",
    ' "Tarvo", old\r\nsite\\ ',
    "\nTarvo",
    "#Tarvo",
    "～Tarvo",
    "\U0001f327Tarvo",
)
EDGE_CASE_NUMBERS = (
    None,
    NAN,
    INF,
    -INF,
    -0.0,
    0.0,
    -1.0,
    1.0,
    5.0,
    10.0,
    25.0,
    187.9,
    188.0,
    188.1,
    1 / 3,
    9.0,
)
EDGE_CASE_FLAGS = ("Yes", "No", "No", "Yes", "yes", " No", "", None)


def to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(SCHEMAS[table_name]))


def add_file(data_dir: Path, table_name: str, table: pa.Table) -> Path:
    """Write a new Parquet part file to the table's directory and return its path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, part_path)
    return part_path


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables to the data directory and return its path. Tables are empty unless rows are given."""
    for table_name in SCHEMAS:
        add_file(
            data_dir,
            table_name,
            to_arrow_table(table_name, rows_by_table.get(table_name, [])),
        )
    return str(data_dir)


def is_test(key: int) -> bool:
    """Return whether the row with this key belongs to the test split."""
    return hashlib.md5(f"1:{key}".encode()).hexdigest() < "33333333"


def make_trip(key: int, **overrides: object) -> dict:
    """Build a valid trip row within the city bounds, with optional column overrides."""
    return {
        "trip_key": key,
        "pickup_datetime": datetime(2021, 6, 1, 12),
        "passenger_count": 1,
        "pickup_longitude": -73.98,
        "pickup_latitude": 40.75,
        "dropoff_longitude": -73.95,
        "dropoff_latitude": 40.78,
        "fare_amount": 10.1,
    } | overrides


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build rows covering the jobs' boundary values, plus nulls, NaN, infinities, duplicates and unusual strings."""
    weather_rows = [
        {
            "obs_id": i - 100,
            "obs_date": (None, date(2016, 2, 29), date(1969, 12, 31))[i % 3],
            "station": (*EDGE_CASE_NAMES, None)[i % 14],
            "rainfall": EDGE_CASE_NUMBERS[i // 3 % 16],
            "cloud_9am": EDGE_CASE_NUMBERS[i // 5 % 16],
            "humidity_3pm": EDGE_CASE_NUMBERS[i // 7 % 16],
            "wind_gust_dir": ("N", "", "NA", "n", None)[i % 5],
            "rain_today": EDGE_CASE_FLAGS[i // 11 % 8],
            "rain_tomorrow": EDGE_CASE_FLAGS[i % 17 % 8],
        }
        for i in range(400)
    ]
    trip_overrides = [
        *({"fare_amount": fare} for fare in EDGE_CASE_NUMBERS),
        *({"passenger_count": count} for count in (None, -1, 0, 6, 7, 10**12)),
        *(
            {"pickup_latitude": lat}
            for lat in (None, NAN, INF, 40.49, 40.92, 40.9200001, 90.0, 91.0)
        ),
        *(
            {"dropoff_longitude": lon}
            for lon in (None, NAN, -INF, -74.27, -73.68, -180.0, 181.0)
        ),
        *(
            {"pickup_latitude": zero, "pickup_longitude": -zero}
            for zero in (0.0, -0.0) * 4
        ),
        {"dropoff_latitude": 40.75, "dropoff_longitude": -73.98},
        {"pickup_datetime": None},
        {"pickup_datetime": None, "fare_amount": NAN},
        {"passenger_count": 0, "fare_amount": -3.0},
        # DST transitions in New York: a nonexistent local time and an ambiguous one.
        {"pickup_datetime": datetime(2021, 3, 14, 2, 30)},
        {"pickup_datetime": datetime(2021, 11, 7, 1, 59, 59, 999_999)},
    ]
    coords = [(-30.0, 140.0), (None, None), (NAN, 140.0), (-30.0, INF), (-12.0, 130.0)]
    search_texts = (
        "Tarvo MET",
        "Cape TarvoBay",
        "Tarvo  Bay",
        "tarvo Étang",
        "",
        "N A",
        "x",
    )
    return {
        "weather_obs": weather_rows + weather_rows[:40] + [weather_rows[120]] * 300,
        "trips": [
            make_trip(-key, **overrides) for key, overrides in enumerate(trip_overrides)
        ],
        "station_coords": [
            {"station": name, "lat": coords[i % 5][0], "lon": coords[i % 5][1]}
            for i, name in enumerate([*EDGE_CASE_NAMES[:10], "Unobserved"])
        ],
        "station_climates": [
            {"station": name, "climate": ("Arid", "temperate", "", "Tropical")[i % 4]}
            for i, name in enumerate([*EDGE_CASE_NAMES[2:], "OnlyListed"])
        ],
        "gazetteer": [
            {
                "place_id": -i,
                "search_text": f"{search_texts[i % 7]}, Australia",
                "match_rank": 2 + i // 14,
            }
            | {"lat": NAN if i == 13 else -20.0 - i, "lon": 120.0 + i}
            for i in range(21)
        ],
    }
