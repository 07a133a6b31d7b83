import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, settings
from pyspark.sql import SparkSession

from rainfare.session import build_session, session_settings
from rainfare.sources.tables import SCHEMAS
from tests.tables import add_file, make_edge_case_rows, write_tables

# Every Hypothesis example runs Spark jobs, so use a few large examples and disable shrinking.
settings.register_profile(
    "spark", max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate]
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the code path for large lookup tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Return a data directory containing the small dataset plus edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table_name in SCHEMAS:
        add_file(
            data_dir, table_name, pq.read_table(f"{small_dir}/{table_name}.parquet")
        )
    return write_tables(data_dir, **make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
