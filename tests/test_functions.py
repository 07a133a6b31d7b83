from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainfare.functions import places
from rainfare.functions.bins import Bins
from rainfare.functions.categories import encode_binary, encode_ordinal
from rainfare.functions.clock import extract_calendar_part, hour_start, month_start
from rainfare.functions.expressions import literal, quoted
from rainfare.functions.geo import (
    BoundingBox,
    PointColumns,
    is_within_bounds,
    manhattan_km,
)
from rainfare.functions.hashing import assign_subset
from rainfare.sources.tables import create_local_df
from tests.tables import EDGE_CASE_NAMES, INF, NAN, is_test


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column ``x`` for the given values, preserving order."""

    def evaluate_expression(expression, values, data_type):
        return [
            row[0]
            for row in create_local_df(spark, zip(values), f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression


@given(
    values=st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**62), 2**62),
        max_size=20,
    )
)
def test_sql_literals_round_trip(spark, values):
    values = [*values, "it's", "\\", "${spark.master}", None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_identifiers_allow_special_characters(spark):
    name = "rain `mm`.total"
    assert spark.range(1).toDF(name).selectExpr(f"{quoted(name)} + 1").first()[0] == 1


def test_bins_match_pandas_cut(spark):
    bins = Bins((-INF, 0, 1, 5, 10, 25, 188))
    values = [-1.0, -0.0, 1e-300, 1.0, 1.1, 5.0, 25.0, 188.0, 188.1, NAN, INF, None]
    df = create_local_df(spark, zip(values), "x double").withColumn(
        "bin_id", bins.bin_id("x")
    )
    expected = [
        None if pd.isna(interval) else str(interval)
        for interval in pd.cut(pd.Series(values), bins.edges)
    ]
    assert [row[0] for row in df.select(bins.label()).collect()] == expected


@pytest.mark.parametrize("edges", [(), (1,), (1, 1), (2, 1), (0, NAN)])
def test_bins_require_strictly_increasing_edges(edges):
    with pytest.raises(ValueError, match="rising"):
        Bins(edges)


def test_encoders_require_exact_label_match(evaluate):
    labels = ["Yes", "No", "yes", " No", "", None]
    assert evaluate(encode_binary("x"), labels, "string") == [
        1,
        0,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(encode_ordinal("x", ["No", "Yes"]), labels, "string") == [
        2,
        1,
        None,
        None,
        None,
        None,
    ]


def test_datetime_functions_ignore_daylight_saving(evaluate):
    new_york_dst_gap = [datetime(2021, 3, 14, 2, 30, 15)]
    assert evaluate(
        extract_calendar_part("x", "hour"), new_york_dst_gap, "timestamp_ntz"
    ) == [2]
    assert evaluate(
        extract_calendar_part("x", "weekday"), new_york_dst_gap, "timestamp_ntz"
    ) == [6]
    assert evaluate(hour_start("x"), new_york_dst_gap, "timestamp_ntz") == [
        datetime(2021, 3, 14, 2)
    ]
    assert evaluate(month_start("x"), new_york_dst_gap, "timestamp_ntz") == [
        date(2021, 3, 1)
    ]


def test_bounding_box_is_inclusive_and_excludes_null_and_nan(evaluate):
    in_bounds = is_within_bounds(
        BoundingBox(south=1.0, north=2.0, west=0.0, east=3.0), PointColumns("x", "x")
    )
    assert evaluate(in_bounds, [1.0, 2.0, 2.1, NAN, None], "double") == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_manhattan_distance_is_symmetric_and_scales_longitude_by_latitude(spark):
    a = PointColumns("lat1", "lon1")
    b = PointColumns("lat2", "lon2")
    df = create_local_df(
        spark,
        [(59.0, 10.0, 61.0, 14.0)],
        "lat1 double, lon1 double, lat2 double, lon2 double",
    )
    a_to_b, b_to_a, a_to_a = df.select(
        manhattan_km(a, b), manhattan_km(b, a), manhattan_km(a, a)
    ).first()
    assert a_to_b == b_to_a == pytest.approx(111.195 * (2 + 4 / 2))
    assert a_to_a == 0


def test_subset_assignment_is_reproducible_outside_spark(evaluate):
    keys = range(-50, 200)
    assert evaluate(assign_subset("x"), keys, "bigint") == [
        "test" if is_test(key) else "train" for key in keys
    ]


def test_inserts_space_before_first_inner_capital_only(evaluate):
    spaced = dict(
        zip(
            EDGE_CASE_NAMES,
            evaluate(
                places.insert_space_before_inner_capital("x"), EDGE_CASE_NAMES, "string"
            ),
        )
    )
    assert spaced["TarvoMET"] == "Tarvo MET"
    assert spaced["CapeTarvoBay"] == "Cape TarvoBay"
    assert spaced["Tarvo Bay"] == "Tarvo  Bay"
    assert spaced["tarvoÉtang"] == "tarvo Étang"
    assert spaced["\nTarvo"] == "\n Tarvo"
    assert spaced["x"] == "x"
    assert spaced[""] == ""


def test_place_names_are_normalized_and_tokenized(evaluate):
    names = ["ÎleTarvo's Øy", " ILE-TARVOS OY", "HQTarvo", "--"]
    assert evaluate(places.tokenize_name("x"), names, "string") == [
        *[["ile", "tarvos", "oy"]] * 2,
        ["hq", "tarvo"],
        [],
    ]
    sites = ["TarvoMET", "Tarvo Airport AWS", "Tarvo, old site", 'Tarvo "top" gauge']
    assert evaluate(
        places.extract_locality_words("x"), [*sites, "Airport"], "string"
    ) == [*[["tarvo"]] * 4, ["airport"]]


def test_place_keys(evaluate):
    words = [["mount", "tarvo", "ck"], ["mountain"], []]
    assert evaluate(places.spelling_key("x"), words, "array<string>") == [
        "mounttarvock",
        "mountain",
        None,
    ]
    assert evaluate(places.abbreviated_key("x"), words, "array<string>") == [
        "mttarvock",
        "mountain",
        None,
    ]
    assert evaluate(places.expanded_key("x"), words, "array<string>") == [
        "mounttarvocreek",
        "mountain",
        None,
    ]
