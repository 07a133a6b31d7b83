"""Ingestion and validation of untrusted external CSV files.

Spark's CSV reader silently repairs malformed quoting and does not report why it rejected a line. Files are therefore
read as plain text, which is splittable at any file size, and validated with built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rainfare.functions.expressions import (
    literal,
    to_sql_literals,
    aliased_columns,
    quoted,
)
from rainfare.session import session_settings
from rainfare.sources.csv_fields import (
    MISSING_TOKENS,
    narrowest_type_index,
    null_if_missing,
    cast_field,
    widest_type,
)
from rainfare.sources.folders import OutputDirectory

# One RFC 4180 field: either quoted with inner quotes doubled, or unquoted with no quotes or commas.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

# Splits ``raw_line`` into unquoted fields, or null if its quoting is malformed. Most lines have no quotes and take
# the fast path of a plain split.
_SPLIT_FIELDS_EXPR = f"""
    CASE WHEN NOT contains(raw_line, '"') THEN split(raw_line, ',')
         WHEN raw_line RLIKE {literal(_RECORD_PATTERN)} THEN transform(
             regexp_extract_all(concat(raw_line, ','), {literal(f"({_FIELD_PATTERN}),")}),
             field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
    END"""

# Whole-stage codegen fuses the checks on a wide record into a method too large for the JIT compiler, which halves
# throughput. With this limit, Spark falls back to many small methods.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _is_header(columns: Sequence[str]) -> str:
    return f"fields = array({to_sql_literals(columns)})"


def parse_and_validate_lines(
    lines_df: DataFrame,
    schema: StructType,
    required: Sequence[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse each ``raw_line`` as one record of ``schema`` and assign it an ``outcome``.

    * ``loaded``: valid lines, with their parsed values in the schema's columns.
    * ``skipped``: empty lines and headers, anywhere in the file.
    * ``bad``: invalid lines, with their ``raw_line`` and the first ``reason`` that applies: malformed quoting, a wrong
      field count, a missing ``required`` field, or a field that is invalid for its type.
    """
    raw_fields = {name: f"get(fields, {i})" for i, name in enumerate(schema.names)}
    normalized_fields = {
        name: null_if_missing(raw_fields[name], missing_tokens) for name in raw_fields
    }
    column_types = {column.name: column.dataType.simpleString() for column in schema}
    error_rules = {
        "fields IS NULL": "'broken quoting'",
        f"size(fields) != {len(schema)}": f"concat('expected {len(schema)} fields, found ', size(fields))",
        **{
            f"{normalized_fields[name]} IS NULL": literal(f"{name} is missing")
            for name in required
        },
        **{
            f"{quoted(name)} IS NULL AND {normalized_fields[name]} IS NOT NULL": literal(
                f"{name} is not a valid {dtype}"
            )
            for name, dtype in column_types.items()
            if dtype != "string"
        },
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {reason}" for condition, reason in error_rules.items()
    )
    return (
        lines_df.selectExpr("raw_line", f"{_SPLIT_FIELDS_EXPR} AS fields")
        .selectExpr(
            "*",
            *(
                f"{cast_field(raw_fields[name], dtype, missing_tokens)} AS {quoted(name)}"
                for name, dtype in column_types.items()
            ),
        )
        .selectExpr(
            "*",
            f"raw_line = '' OR {_is_header(schema.names)} AS skipped",
            f"CASE {when_clauses} END AS fault",
        )
        .selectExpr(
            *map(quoted, schema.names),
            "if(skipped OR fault IS NULL, NULL, raw_line) AS raw_line",
            "if(skipped, NULL, fault) AS reason",
            "CASE WHEN skipped THEN 'skipped' WHEN fault IS NULL THEN 'loaded' ELSE 'bad' END AS outcome",
        )
    )


@dataclass(frozen=True)
class IngestionResult:
    """The result of a CSV ingestion, read back from the written tables."""

    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The valid records, cast to the schema's types."""
        return self.lines.filter("outcome = 'loaded'").drop(
            "raw_line", "reason", "outcome"
        )

    @property
    def quarantine(self) -> DataFrame:
        """The raw text and rejection reason of each invalid line."""
        return self.lines.filter("outcome = 'bad'").select("raw_line", "reason")

    @property
    def line_counts(self) -> DataFrame:
        """Line counts by outcome and reason, which sum to the total number of input lines."""
        return self.lines.groupBy("outcome", "reason").agg(
            *aliased_columns(n_lines="count(*)")
        )


def ingest_csv_files(
    input_dir: str,
    output: OutputDirectory,
    schema: StructType,
    required: Sequence[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> IngestionResult:
    """Ingest a directory of CSV files in a single pass with no shuffle.

    Valid records are written to ``delivery/outcome=loaded`` and quarantined lines to ``delivery/outcome=bad``. A rerun
    overwrites both.
    """
    # Strip a carriage return only when it is part of a CRLF line ending; anywhere else it is data.
    lines_df = output.spark.read.text(input_dir, lineSep="\n").selectExpr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line"
    )
    validated_df = parse_and_validate_lines(lines_df, schema, required, missing_tokens)
    with session_settings(output.spark, _CODEGEN_SETTINGS):
        return IngestionResult(
            output.save("delivery", validated_df, split_by=["outcome"])
        )


def infer_column_types(
    lines_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Infer each column's type from its raw text and count its present and missing values.

    Headers, malformed lines and records with the wrong field count are ignored.
    """
    valid_fields_expr = (
        f"if(size(fields) = {len(columns)} AND NOT {_is_header(columns)}, fields, NULL)"
    )
    group_cols = list(map(quoted, by))
    return (
        lines_df.selectExpr(*group_cols, f"{_SPLIT_FIELDS_EXPR} AS fields")
        .selectExpr(
            *group_cols, f"posexplode({valid_fields_expr}) AS (position, field)"
        )
        .selectExpr(
            *group_cols, "position", f"{narrowest_type_index('field')} AS narrowest"
        )
        .groupBy(*group_cols, "position")
        .agg(
            *aliased_columns(
                column_name=f"array({to_sql_literals(columns)})[position]",
                inferred_type=widest_type("narrowest"),
                n_present="count(narrowest)",
                n_missing="count(*) - count(narrowest)",
            )
        )
        .drop("position")
    )
