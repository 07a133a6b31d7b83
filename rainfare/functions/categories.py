"""Numeric encodings for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rainfare.functions.expressions import literal, to_sql_literals, quoted


def encode_binary(column: str, positive: str = "Yes", negative: str = "No") -> Column:
    """Encode ``positive`` as 1, ``negative`` as 0 and anything else as null. Matching is exact."""
    return expr(
        f"CASE {quoted(column)} WHEN {literal(positive)} THEN 1Y WHEN {literal(negative)} THEN 0Y END"
    )


def encode_indicator(column: str, label: str) -> Column:
    """Return 1 where the column equals ``label`` and 0 otherwise, including for nulls."""
    return expr(f"if({quoted(column)} = {literal(label)}, 1Y, 0Y)")


def encode_ordinal(column: str, labels: Sequence[str]) -> Column:
    """Return the 1-based position of the value in ``labels``, or null for an unknown label."""
    return expr(
        f"int(nullif(array_position(array({to_sql_literals(labels)}), {quoted(column)}), 0))"
    )
