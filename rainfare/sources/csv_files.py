"""CSV I/O using Spark's built-in reader and writer, configured for lossless round trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rainfare.functions.expressions import listed, aliased_columns, quoted
from rainfare.sources.csv_fields import (
    COMMON_MISSING_TOKENS,
    TYPE_PATTERNS_WITH_INFINITY,
    narrowest_type_index,
    cast_field,
    widest_type,
)
from rainfare.sources.folders import OutputDirectory

# Files that may contain quoted line breaks are not splittable, so keep each one small.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Per-type SQL templates applied before writing. The writer's default timestamp format would drop microseconds.
_FIELD_EXPR_BY_TYPE = {"string": "nullif({}, '')", "timestamp_ntz": "string({})"}


def write_csv(df: DataFrame, output: OutputDirectory, name: str) -> str:
    """Write ``df`` as RFC 4180 files with headers, overwriting any previous run, and return the directory path.

    Nulls and empty strings both become empty fields. All other values round-trip through ``read_csv``.
    """
    path = output.claim(name)
    field_exprs = [
        f"{_FIELD_EXPR_BY_TYPE.get(dtype, '{}').format(quoted(column))} AS {quoted(column)}"
        for column, dtype in df.dtypes
    ]
    df.selectExpr(*field_exprs).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path, mode="overwrite")
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files in the ``write_csv`` format, with LF or CRLF line endings. Only empty fields are read as null.

    The read fails if the header's column names or order differ from the schema, or if a field is invalid for its type.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)


def read_csv_with_inferred_schema(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = COMMON_MISSING_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header, inferring the narrowest valid type for each column. ``inf`` counts as numeric.

    Spark's built-in inference supports only one missing-value token, so a numeric column with both ``NA`` and ``N/A``
    is inferred as a string. If no field contains a line break, disable ``multi_line`` to make large files splittable.
    """
    raw_df = spark.read.options(**_CSV_OPTIONS, multiLine=multi_line).csv(path)
    fields_df = raw_df.selectExpr(
        f"posexplode(array({listed(raw_df.columns)})) AS (position, field)"
    )
    type_index = narrowest_type_index(
        "field", missing_tokens, TYPE_PATTERNS_WITH_INFINITY
    )
    inferred_types = dict(
        fields_df.groupBy("position")
        .agg(*aliased_columns(type=widest_type(type_index)))
        .collect()
    )
    return raw_df.selectExpr(
        *(
            f"{cast_field(name, inferred_types.get(i, 'string'), missing_tokens, TYPE_PATTERNS_WITH_INFINITY)} AS {name}"
            for i, name in enumerate(map(quoted, raw_df.columns))
        )
    )
