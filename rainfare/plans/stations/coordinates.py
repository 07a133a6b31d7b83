"""Jobs that geocode stations and maintain their coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StringType, StructField, StructType

from rainfare.functions.expressions import finite
from rainfare.functions.geo import PointColumns, has_finite_coordinates, manhattan_km
from rainfare.operators.frequencies import count_values
from rainfare.operators.geocoding import compute_bounding_box, geocode, geocode_fuzzy
from rainfare.plans.weather.observations import (
    filter_labelled,
    read_climates,
    read_observations,
)
from rainfare.sources.batch_table import BatchTable
from rainfare.sources.csv_files import read_csv, write_csv
from rainfare.sources.folders import OutputDirectory, checkpointed
from rainfare.sources.tables import STATION_COORDS, read_table

COUNTRY = "Australia"
POSITION = PointColumns("lat", "lon")
MAP_PADDING_DEGREES = 5.0

# Saved coordinates further than this from the best gazetteer match probably refer to another place with the same name.
MAX_MATCH_DISTANCE_KM = 50

STORED_COORDS_SCHEMA = StructType(
    [*STATION_COORDS.fields, StructField("outcome", StringType())]
)


def get_distinct_stations(df: DataFrame) -> DataFrame:
    """Return the distinct non-null station names, without normalizing them."""
    return df.select("station").filter("station IS NOT NULL").distinct()


def look_up(stations: DataFrame, data_dir: str) -> DataFrame:
    """Add each station's best gazetteer match as ``place``, using an exact match on the search text."""
    return geocode(
        stations,
        "station",
        read_table(stations.sparkSession, data_dir, "gazetteer"),
        COUNTRY,
    )


def read_coordinates(spark: SparkSession, path: str) -> DataFrame:
    """Read station coordinates from CSV. Station names are never null, so an empty name is read as an empty string."""
    return read_csv(spark, path, STATION_COORDS).fillna("", ["station"])


def with_observation_count(stations: DataFrame, observations: DataFrame) -> DataFrame:
    """Add each station's labelled observation count, joined on station name; 0 if it has none."""
    counts = count_values(filter_labelled(observations), "station").withColumnRenamed(
        "n", "frequency"
    )
    return stations.join(counts, "station", "left").fillna(0, ["frequency"])


def map_points(
    coordinates: DataFrame, observations: DataFrame, climates: DataFrame
) -> DataFrame:
    """Return each saved station with its observation count, its climate and the padded bounding box of all stations."""
    positions = coordinates.selectExpr(
        "station", f"{finite('lat')} AS lat", f"{finite('lon')} AS lon"
    )
    points = with_observation_count(positions, observations).join(
        climates, "station", "left"
    )
    bounding_box = (
        compute_bounding_box(coordinates, POSITION, MAP_PADDING_DEGREES)
        .select(struct("*"))
        .scalar()
    )
    return points.withColumn("limits", bounding_box).select(*points.columns, "limits.*")


def station_map_points(
    spark: SparkSession, coordinates_csv: str, data_dir: str
) -> DataFrame:
    """Build the station map dataset from the coordinates CSV written by ``station_geocode_export``."""
    coordinates = read_coordinates(spark, coordinates_csv)
    return map_points(
        coordinates, read_observations(spark, data_dir), read_climates(spark, data_dir)
    )


def station_geocode_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode every station with a labelled observation and save the coordinates for later runs.

    Saves ``coordinates`` as CSV, with empty fields for unmatched stations, and the unmatched names as ``not_found``.
    """
    output = OutputDirectory(spark, output_dir, "station_geocode_export")
    geocoded = checkpointed(
        look_up(
            get_distinct_stations(filter_labelled(read_observations(spark, data_dir))),
            data_dir,
        )
    )
    write_csv(
        geocoded.select("station", "place.lat", "place.lon"), output, "coordinates"
    )
    output.save(
        "not_found", geocoded.filter("place IS NULL").select("station", "search_text")
    )
    return geocoded.select("station", "search_text", "place.lat", "place.lon")


def station_coords_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert a stored copy of the station coordinates, geocoding only new and unresolved names.

    The copy is stored as ``station_coords``, and a run with no changes writes no rows to it. Coordinates in the source
    table in ``data_dir`` always take precedence over stored ones. ``outcome`` gives each row's status relative to the
    current source table: ``kept``, ``updated`` or ``inserted``.
    """
    output = OutputDirectory(spark, output_dir, "station_coords_refresh")
    target_table = BatchTable(
        output, "station_coords", STORED_COORDS_SCHEMA, keys=("station",)
    )
    source_coords = read_table(spark, data_dir, "station_coords").withColumn(
        "listed", lit(True)
    )
    was_geocoded = (col("outcome") != "kept") & has_finite_coordinates(POSITION)
    stored_coords = target_table.latest().select(
        "station",
        struct(*POSITION, "outcome").alias("stored"),
        was_geocoded.alias("found"),
    )
    stations = source_coords.join(
        get_distinct_stations(read_observations(spark, data_dir)), "station", "full"
    )
    stations = checkpointed(
        stations.join(stored_coords, "station", "left").withColumn(
            "located", has_finite_coordinates(POSITION)
        )
    )

    is_resolved = "(located OR found) IS TRUE"
    resolved = stations.filter(is_resolved).selectExpr(
        "*", "if(located, NULL, (stored.lat, stored.lon)) AS match"
    )
    geocoded = look_up(stations.filter(f"NOT {is_resolved}"), data_dir).selectExpr(
        *stations.columns, "if(place IS NULL, NULL, (place.lat, place.lon)) AS match"
    )
    current_coords = resolved.union(geocoded).selectExpr(
        "station",
        "if(match IS NULL, lat, match.lat) AS lat",
        "if(match IS NULL, lon, match.lon) AS lon",
        "CASE WHEN listed IS NULL THEN 'inserted' WHEN match IS NULL THEN 'kept' ELSE 'updated' END AS outcome",
        "stored",
    )
    changed_rows = checkpointed(
        current_coords.filter("NOT stored <=> (lat, lon, outcome)").drop("stored")
    )
    if not changed_rows.isEmpty():
        target_table.append(changed_rows)
    return target_table.latest().join(stations, "station", "semi")


def station_coords_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saved coordinates over 50 km from the best gazetteer match, likely another place with the same name."""
    match_position = PointColumns("match_lat", "match_lon")
    return (
        look_up(
            read_table(spark, data_dir, "station_coords").filter(
                has_finite_coordinates(POSITION)
            ),
            data_dir,
        )
        .selectExpr("*", "place.lat AS match_lat", "place.lon AS match_lon")
        .filter(has_finite_coordinates(match_position))
        .select(
            "station",
            "place.place_id",
            "n_candidates",
            manhattan_km(POSITION, match_position).alias("gap_km"),
        )
        .filter(f"gap_km > {MAX_MATCH_DISTANCE_KM}")
    )


def geocode_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each observed station to its likeliest place, handling spacing, case, abbreviations and ambiguity."""
    stations = get_distinct_stations(read_observations(spark, data_dir))
    return geocode_fuzzy(
        stations, "station", read_table(spark, data_dir, "gazetteer"), COUNTRY
    )
