"""Helpers for building Spark SQL expression strings.

Every ``Column`` method is a call into the JVM. Across two dozen columns that overhead exceeds the runtime of many
queries, so wide expressions are built as SQL strings and parsed once.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

Scalar = str | int | float | None


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def double(value: float | None) -> str:
    """Format ``value`` as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal."""
    if isinstance(value, str):
        # Escape "${name}" so that Spark's variable substitution does not replace it with a session config value.
        return (
            "'"
            + value.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{")
            + "'"
        )
    if isinstance(value, float):
        return double(value)
    return "NULL" if value is None else f"({value})"


def to_sql_literals(values: Iterable[Scalar]) -> str:
    """Format Python values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(expressions)})"


def struct(**fields: str) -> str:
    """Build a SQL struct with one field per keyword argument."""
    return f"struct({', '.join(f'{expression} AS {quoted(name)}' for name, expression in fields.items())})"


def is_finite(expression: str) -> str:
    """Build a predicate that is true for finite numbers, false for NaN and infinities, and null for null."""
    return f"(abs({expression}) < double('inf'))"


def finite(expression: str) -> str:
    """Build an expression that replaces NaN and infinities with null."""
    return f"if({is_finite(expression)}, {expression}, NULL)"


def scattered(expression: str) -> str:
    """Build a grouping key that reduces hash collisions when aggregating on round doubles such as 17.0.

    Spark's fast aggregation hash map buckets a double by its low-order bits, which are all zero for such values.
    """
    return f"{expression} * pi()"


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
