"""CSV in and out. All the lines here, the deliberately broken ones too, are made up for the tests."""

import csv
from collections import Counter
from datetime import date, datetime
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from rainfare.plans.trips.cleaning import trip_csv_load
from rainfare.sources.csv_files import (
    read_csv,
    read_csv_with_inferred_schema,
    write_csv,
)
from rainfare.sources.deliveries import (
    parse_and_validate_lines,
    infer_column_types,
    ingest_csv_files,
)
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.tables import EDGE_CASE_NAMES, INF, NAN

SCHEMA = "id bigint, day date, name string, amount double"

VALID_LINES = {
    "1,2020-02-29,Tarvo,1.5": (1, date(2020, 2, 29), "Tarvo", 1.5),
    '"2","2020-01-01"," a ""b"", c ","-.5e+1"': (
        2,
        date(2020, 1, 1),
        ' a "b", c ',
        -5.0,
    ),
    " +3 ,NA,N/A, 7. ": (3, None, None, 7.0),
    '4,,"",NaN': (4, None, None, None),
    '-9223372036854775808,"null", NA,null': (-(2**63), None, " NA", None),
    '6,,"' + 'x"",' * 20_000 + '",0': (6, None, 'x",' * 20_000, 0.0),
    '7,,"""\r",1': (7, None, '"\r', 1.0),
    "8,,\\\0#é ,1": (8, None, "\\\0#é ", 1.0),
}
INVALID_LINES = {
    "1,2020-01-01,a": "expected 4 fields, found 3",
    "1,2020-01-01,a,1,": "expected 4 fields, found 5",
    " ": "expected 4 fields, found 1",
    '1,2020-01-01,"a,1': "broken quoting",
    '1,2020-01-01,a"b,1': "broken quoting",
    '1,2020-01-01,"a"b,1': "broken quoting",
    "NA,2020-01-01,a,1": "id is missing",
    "1.0,2020-01-01,a,1": "id is not a valid bigint",
    "9223372036854775808,2020-01-01,a,1": "id is not a valid bigint",
    "1,2021-02-29,a,1": "day is not a valid date",
    "1,2020-1-1,a,1": "day is not a valid date",
    "1,0000-01-01,a,1": "day is not a valid date",
    **{
        f"1,2020-01-01,a,{amount}": "amount is not a valid double"
        for amount in (
            "nan",
            "Infinity",
            "5d",
            "0x1p3",
            '"1,5"',
            "1 mm",
            " ",
            " NA",
            ".",
            "1e",
            "\t1",
            "١",
        )
    },
}
SKIPPED_LINES = ["id,day,name,amount", "", "id,day,name,amount"]


def test_every_line_is_loaded_quarantined_or_skipped(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\ufeff" + "\r\n".join([*SKIPPED_LINES, *VALID_LINES]), "utf-8", newline=""
    )
    (tmp_path / "in/b.csv").write_text(
        "\n".join([*INVALID_LINES, *VALID_LINES]) + "\n", "utf-8"
    )
    output = OutputDirectory(spark, str(tmp_path / "out"))
    for _rerun in range(2):
        result = ingest_csv_files(
            str(tmp_path / "in"), output, StructType.fromDDL(SCHEMA), required=["id"]
        )
        assert_same_rows(result.rows, [*VALID_LINES.values()] * 2)
        assert_same_rows(result.quarantine, INVALID_LINES.items())
    counts = result.line_counts.collect()
    assert sum(row.n_lines for row in counts) == 2 * len(VALID_LINES) + len(
        INVALID_LINES
    ) + len(SKIPPED_LINES)


def test_timestamps_are_validated_and_not_shifted_by_time_zone(spark, tmp_path):
    times = [
        "2021-03-14 02:30:00",
        "2021-03-14 24:00:00",
        "2021-03-14 02:30:60",
        "2021-03-14T02:30:00",
        "2021-03-14",
    ]
    (tmp_path / "rides.csv").write_text(
        "\n".join(f"{key},{time},1,0,0,0,0,-5" for key, time in enumerate(times))
    )
    assert collect_rows(trip_csv_load(spark, str(tmp_path))) == [
        (0, datetime(2021, 3, 14, 2, 30), 1, 0, 0, 0, 0, -5)
    ]


@given(records=st.lists(st.tuples(st.text('ab," '), st.text('ab," ')), min_size=20))
def test_quoted_field_parsing_matches_stdlib_csv(spark, records):
    lines = [
        ",".join('"' + field.replace('"', '""') + '"' for field in record)
        for record in records
    ]
    assert [tuple(record) for record in csv.reader(lines)] == records
    parsed_df = parse_and_validate_lines(
        create_local_df(spark, zip(lines), "raw_line string"),
        StructType.fromDDL("x string, y string"),
    )
    assert collect_rows(parsed_df.select("x", "y")) == [
        (x or None, y or None) for x, y in records
    ]


def test_single_value_widens_inferred_column_type(spark):
    lines = [
        "a,b,c,d,e,f",
        "1,1,1,1,NA,1",
        " -2 ,NA,2.5,two,,99999999999999999999",
        "too,short",
    ]
    types_df = infer_column_types(
        create_local_df(spark, zip(lines), "raw_line string"), list("abcdef")
    )
    expected = [
        ("bigint", 2, 0),
        ("double", 1, 1),
        ("double", 2, 0),
        ("string", 2, 0),
        ("double", 0, 2),
    ]
    assert sorted(collect_rows(types_df)) == [
        (name, *row) for name, row in zip("abcdef", [*expected, ("double", 2, 0)])
    ]


def test_infers_numeric_types_despite_mixed_null_tokens(spark, tmp_path):
    (tmp_path / "mixed.csv").write_text(
        'id,rain mm,name\n1,NA,"a, b"\n2,N/A,null\n3,0.5,7\n'
    )
    df = read_csv_with_inferred_schema(spark, str(tmp_path))
    assert df.dtypes == [("id", "bigint"), ("rain mm", "double"), ("name", "string")]
    assert_same_rows(df, [(1, None, "a, b"), (2, None, None), (3, 0.5, "7")])


def test_short_strings_of_special_characters_round_trip(spark):
    strings = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product(' ,"\\\r\n#\0\ufeffa', repeat=length)
    ]
    df = create_local_df(spark, zip(strings, strings), "first string, last string")
    assert_same_rows(
        read_csv(spark, write_csv(df, OutputDirectory(spark), "table"), df.schema), df
    )


@given(
    extra=st.lists(
        st.tuples(st.text(), st.floats(), st.dates(), st.datetimes()), min_size=40
    )
)
def test_csv_round_trip_preserves_values(spark, extra):
    strings = [
        *EDGE_CASE_NAMES,
        "\r",
        "a\r",
        "\r\n",
        '"',
        '""',
        "\\",
        '\\"',
        "\t",
        "\0",
        "null",
        None,
    ]
    edge_cases = [
        (text, number, date(1582, 10, 10), None)
        for text in strings
        for number in (NAN, -INF, 5e-324, 0.1 + 0.2)
    ]
    rows = [*edge_cases, (None, None, None, None), *extra]
    df = create_local_df(
        spark, rows, "text string, number double, day date, time timestamp_ntz"
    )
    path = write_csv(df, OutputDirectory(spark), "table")
    actual = [
        (text, repr(number), *times)
        for text, number, *times in collect_rows(read_csv(spark, path, df.schema))
    ]
    assert Counter(actual) == Counter(
        (text or None, repr(number), *times) for text, number, *times in rows
    )


def test_read_csv_raises_on_malformed_record(spark, tmp_path):
    (tmp_path / "part.csv").write_text("id,day,name,amount\n1,2020-01-01,a,much\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(SCHEMA)).collect()


def test_reads_multiline_fields_infinities_and_custom_null_tokens(spark, tmp_path):
    (tmp_path / "part.csv").write_text(
        'name,lat,lon\n"A\nB",-Infinity,nan\nC,inf,-999\nNULL,1,#N/A\n'
    )
    assert_same_rows(
        read_csv_with_inferred_schema(spark, str(tmp_path)),
        [("A\nB", -INF, None), ("C", INF, -999.0), (None, 1.0, None)],
    )
    custom_tokens_df = read_csv_with_inferred_schema(
        spark, str(tmp_path), missing_tokens=["-999", "nan", "#N/A"]
    )
    assert_same_rows(
        custom_tokens_df, [("A\nB", -INF, None), ("C", INF, None), ("NULL", 1.0, None)]
    )


def test_read_csv_accepts_lf_and_crlf_and_rejects_mismatched_header(spark, tmp_path):
    schema = StructType.fromDDL("station string, lat double, lon double")
    (tmp_path / "a.csv").write_bytes(b"station,lat,lon\r\nA,,\r\nB,-30,140\r\n")
    (tmp_path / "b.csv").write_bytes(b"station,lat,lon\nC,,\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path), schema),
        [("A", None, None), ("B", -30.0, 140.0), ("C", None, None)],
    )
    (tmp_path / "c.csv").write_bytes(b"station,lon,lat\nD,140,-30\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), schema).collect()
