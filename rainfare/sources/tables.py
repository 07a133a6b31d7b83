"""Input table schemas and readers. Each table is a ``<table>.parquet`` file or directory under the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rainfare.sources.folders import is_directory


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


WEATHER_OBS = _build_schema(
    obs_id=LongType(),
    obs_date=DateType(),
    station=StringType(),
    min_temp=DoubleType(),
    max_temp=DoubleType(),
    rainfall=DoubleType(),
    evaporation=DoubleType(),
    sunshine=DoubleType(),
    wind_gust_dir=StringType(),
    wind_gust_speed=DoubleType(),
    wind_dir_9am=StringType(),
    wind_dir_3pm=StringType(),
    wind_speed_9am=DoubleType(),
    wind_speed_3pm=DoubleType(),
    humidity_9am=DoubleType(),
    humidity_3pm=DoubleType(),
    pressure_9am=DoubleType(),
    pressure_3pm=DoubleType(),
    cloud_9am=DoubleType(),
    cloud_3pm=DoubleType(),
    temp_9am=DoubleType(),
    temp_3pm=DoubleType(),
    rain_today=StringType(),
    rain_tomorrow=StringType(),
)
TRIPS = _build_schema(
    trip_key=LongType(),
    pickup_datetime=TimestampNTZType(),
    passenger_count=LongType(),
    pickup_longitude=DoubleType(),
    pickup_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
    fare_amount=DoubleType(),
)
STATION_COORDS = _build_schema(station=StringType(), lat=DoubleType(), lon=DoubleType())
STATION_CLIMATES = _build_schema(station=StringType(), climate=StringType())
GAZETTEER = _build_schema(
    place_id=LongType(),
    search_text=StringType(),
    match_rank=IntegerType(),
    lat=DoubleType(),
    lon=DoubleType(),
    display_name=StringType(),
)
CSV_LINES = _build_schema(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)

SCHEMAS = {
    "weather_obs": WEATHER_OBS,
    "trips": TRIPS,
    "station_coords": STATION_COORDS,
    "station_climates": STATION_CLIMATES,
    "gazetteer": GAZETTEER,
    "weather_csv_lines": CSV_LINES,
    "trip_csv_lines": CSV_LINES,
}

# Input size limit for a streaming micro-batch, per cluster core.
BATCH_BYTES_PER_CORE = 256 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_with_file_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema stored in its Parquet files, for jobs that profile arbitrary columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema. The table may be partitioned by any column."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        # By default, a file that is moved in with a modification time over a week old is silently skipped.
        maxFileAge="36500d",
    )
    # The file source accepts a single file only as a glob, while partition discovery requires a non-glob path.
    path = f"{data_dir}/{name}.parquet"
    stream_df = reader.parquet(
        path if is_directory(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
    return stream_df.select(*SCHEMAS[name].names)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a parameter grid or model weights.

    Converting through Arrow produces a local relation of known size that can be read without Python workers.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
