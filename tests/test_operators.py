"""Tests for operators whose execution strategy depends on input size or skew."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import asc, desc, spark_partition_id

from rainfare.operators import joins, splitting
from rainfare.operators.cleaning import compute_fill_values
from rainfare.operators.joins import lookup_join
from rainfare.operators.ranking import with_row_number
from rainfare.operators.scaling import Scaler
from rainfare.operators.splitting import split_exactly
from rainfare.plans.weather.preparation import weather_split_exact
from rainfare.plans.weather.sql import EXAMPLES
from rainfare.session import session_settings
from rainfare.sources.tables import create_local_df
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows, run_sql


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where half of the rows are duplicates of one hot key and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'k0' WHEN id % 4 = 1 THEN concat('k', id % 500) END AS key"
    return spark.range(0, 8_000, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(300).selectExpr("concat('k', id) AS key", "id AS payload")


def test_small_lookup_is_broadcast(skewed_facts, lookup):
    assert "Exchange hashpartitioning" not in get_physical_plan(
        lookup_join(skewed_facts, lookup, "key")
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed_facts, lookup, "key")
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_is_shuffled_and_hot_keys_are_salted(
    skewed_facts, lookup, monkeypatch, many_partitions, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    joined_df = lookup_join(skewed_facts, lookup, "key", how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_facts.join(lookup, "key", how))
    key_partitions = collect_rows(joined_df.select("key", spark_partition_id()))
    assert (
        max(
            Counter(
                partition_id for key, partition_id in key_partitions if key == "k0"
            ).values()
        )
        <= 2_000
    )


def test_lookup_size_accounts_for_string_length(spark):
    assert (
        joins.measure_size_bytes(spark.range(10).selectExpr("repeat('x', 5000)"))
        > 50_000
    )


def test_row_numbers_match_window_function_across_partitions(spark, many_partitions):
    df = spark.range(3_000).selectExpr(
        "id % 2 AS half", "if(id % 3 = 0, id % 7, 1) AS n", "id"
    )
    numbered_df = with_row_number(df, [desc("n"), asc("id")], by=["half"])
    assert_same_rows(
        numbered_df,
        df.selectExpr("*", "row_number() OVER (PARTITION BY half ORDER BY n DESC, id)"),
    )


def test_exact_split_assigns_duplicate_rows_independently(spark, monkeypatch):
    df = spark.range(3_001).selectExpr("if(id % 3 = 0, 0, id) AS key")
    split_counts = Counter(collect_rows(split_exactly(df)))
    assert sum(n for (_, subset), n in split_counts.items() if subset == "test") == 601
    assert split_counts[0, "test"] + split_counts[0, "train"] == 1_001
    assert split_counts[0, "test"] / 1_001 == pytest.approx(0.2, abs=0.04)

    # Split the same rows in a different order, with limits low enough to force multiple blocks and a second pass.
    for limit_name, value in {
        "COPIES_PER_BLOCK": 64,
        "RANGE_BITS": 3,
        "SORTABLE_ROWS": 100,
    }.items():
        monkeypatch.setattr(splitting, limit_name, value)
    assert (
        Counter(collect_rows(split_exactly(df.orderBy(desc("key")).repartition(5))))
        == split_counts
    )


@pytest.mark.parametrize(
    ("n", "fraction", "n_test"),
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7)],
)
def test_exact_split_rounds_test_size_up(spark, n, fraction, n_test):
    subsets = [row.subset for row in split_exactly(spark.range(n), fraction).collect()]
    assert (len(subsets), subsets.count("test")) == (n, n_test)


def test_exact_weather_split_is_balanced_across_stations(spark, medium_dir):
    labeled_pdf = run_sql(
        f"SELECT obs_id, station FROM {EXAMPLES}", medium_dir
    ).to_pandas()
    split_pdf = weather_split_exact(spark, medium_dir).toArrow().to_pandas()
    assert sorted(split_pdf.obs_id) == sorted(labeled_pdf.obs_id)
    assert (split_pdf.subset == "test").sum() == math.ceil(len(labeled_pdf) / 5)
    for _, group in split_pdf.merge(labeled_pdf.drop_duplicates()).groupby("station"):
        assert len(group) < 100 or abs(
            (group.subset == "test").mean() - 0.2
        ) <= 2.5 / math.sqrt(len(group))


@pytest.mark.parametrize(
    ("strategy", "typical"), [("median", 3.0), ("mean", 4.0), ("mode", 1.0)]
)
def test_fill_values_are_computed_from_valid_values_only(spark, strategy, typical):
    df = create_local_df(
        spark, [(x, None) for x in (1, 1, 2, 4, 8, 8, -5, None)], "x int, empty int"
    )
    assert compute_fill_values(df, {"x": "x > 0", "empty": "empty > 0"}, strategy) == {
        "x": typical,
        "empty": None,
    }


def test_scaler_round_trips_through_table(spark):
    df = create_local_df(
        spark,
        [(1.0, 7.0, None), (3.0, 7.0, None)],
        "x double, constant double, empty double",
    )
    scaler = Scaler.from_table(Scaler.fit(df, df.columns).to_table(spark))
    assert_same_rows(scaler.apply(df), [(-1.0, 0.0, None), (1.0, 0.0, None)])
