"""Missing-value handling, strict casting and type inference for CSV fields.

Spark's casts are lenient: they accept ``nan`` and ``5d`` as numbers and ``2020-1`` as a date. A field is therefore
cast only if it matches the regex for its type. The functions here take and return SQL expression strings.
"""

from collections.abc import Mapping, Sequence

from rainfare.functions.expressions import literal, to_sql_literals

# Tokens that represent a missing value in ingested files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null")

# The tokens above, plus those written by other common tools.
COMMON_MISSING_TOKENS = (
    *MISSING_TOKENS,
    *("n/a", "nan", "-NaN", "-nan", "NULL", "None", "<NA>", "#NA", "#N/A", "#N/A N/A"),
    *("1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The regex a field must match for each type. Spaces around numbers are allowed.
TYPE_PATTERNS = {
    "bigint": " *+[+-]?[0-9]++ *+",
    "double": r" *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
TYPE_PATTERNS_WITH_INFINITY = TYPE_PATTERNS | {
    "double": f"(?:{TYPE_PATTERNS['double']}| *+[+-]?(?i:inf|infinity) *+)"
}

# Candidate types for inference, narrowest first.
INFERRED_TYPES = ("bigint", "double", "string")


def null_if_missing(field: str, missing_tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Replace missing-value tokens in the field with null."""
    return (
        f"if({field} IN ({to_sql_literals(missing_tokens or [None])}), NULL, {field})"
    )


def _matches_type_pattern(
    field: str, type_name: str, patterns: Mapping[str, str]
) -> str:
    return f"{field} RLIKE " + literal(rf"\A{patterns[type_name]}\z")


def cast_field(
    field: str,
    type_name: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    patterns: Mapping[str, str] = TYPE_PATTERNS,
) -> str:
    """Cast the field to ``type_name``, yielding null if it is missing or invalid."""
    if type_name == "string":
        return null_if_missing(field, missing_tokens)
    return f"if({_matches_type_pattern(field, type_name, patterns)}, try_cast({null_if_missing(field, missing_tokens)} AS {type_name}), NULL)"


def narrowest_type_index(
    field: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    patterns: Mapping[str, str] = TYPE_PATTERNS,
) -> str:
    """Return the ``INFERRED_TYPES`` index of the field's narrowest valid type, or null if the field is missing."""
    return f"""CASE WHEN {null_if_missing(field, missing_tokens)} IS NULL THEN NULL
                    WHEN NOT {_matches_type_pattern(field, "double", patterns)} THEN 2
                    WHEN contains({field}, '.') OR try_cast({field} AS bigint) IS NULL THEN 1
                    ELSE 0 END"""


def widest_type(type_index: str) -> str:
    """Aggregate ``narrowest_type_index`` values into the name of the narrowest type valid for the whole column.

    A missing value counts as a double, matching pandas, whose integer columns are not nullable.
    """
    return f"array({to_sql_literals(INFERRED_TYPES)})[max(coalesce({type_index}, 1))]"
