"""Geocode place names by joining to a gazetteer instead of making one web request per name.

A gazetteer lists candidate places (``place_id``, ``match_rank``, ``lat``, ``lon``) for a ``search_text`` of the form
``name, country``. It is always deduplicated to the best candidate per join key, so places that share a name never
cause join fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from rainfare.functions import places
from rainfare.functions.expressions import (
    double,
    finite,
    literal,
    to_sql_literals,
    aliased_columns,
    quoted,
)
from rainfare.functions.geo import PointColumns
from rainfare.operators.joins import lookup_join
from rainfare.sources.folders import checkpointed

# Match types in descending order of confidence.
MATCH_TYPES = ("exact", "spelling", "abbreviation", "locality")


def geocode(
    names: DataFrame, column: str, gazetteer: DataFrame, country: str
) -> DataFrame:
    """Geocode a table of distinct names by exact match on ``search_text``.

    Adds ``search_text``, ``n_candidates`` and ``place``, a struct of the candidate with the lowest rank, with ties
    broken by lowest id. The last two are null for unmatched names.
    """
    best_candidates = gazetteer.groupBy("search_text").agg(
        *aliased_columns(
            place="min(struct(match_rank, place_id, lat, lon))", n_candidates="count(*)"
        )
    )
    return names.withColumn("search_text", places.search_text(column, country)).join(
        best_candidates, "search_text", "left"
    )


def geocode_fuzzy(
    names: DataFrame, column: str, gazetteer: DataFrame, country: str
) -> DataFrame:
    """Fuzzy-match distinct names to their most likely place in ``country``, allowing for spelling variations.

    Names and places are each expanded to a few match keys and equi-joined on them, avoiding pairwise comparisons. The
    highest-confidence match type is selected, with ties broken by lowest rank and then lowest id.

    Returns:
        One row per name with ``place_id``, ``matched_text``, ``lat``, ``lon``, ``match_kind`` (one of ``MATCH_TYPES``)
        and ``n_candidates``, the number of places under the selected key. Unmatched names have nulls and 0 candidates.
    """
    name_keys = _explode_match_keys(
        names.withColumns(
            {
                "words": places.tokenize_name(column),
                "locality": places.extract_locality_words(column),
            }
        ),
        column,
        (places.search_text(column, country), "exact"),
        (places.spelling_key("words"), "spelling"),
        (places.abbreviated_key("words"), "abbreviation"),
        (places.expanded_key("words"), "abbreviation"),
        (places.abbreviated_key("locality"), "locality"),
    )
    matches = lookup_join(
        name_keys, checkpointed(_build_place_index(gazetteer, country)), "key"
    )
    candidate = "struct(greatest(doubt, entry.doubt) AS doubt, entry.place AS place, n_candidates)"
    best_matches = matches.groupBy(column).agg(
        *aliased_columns(best=f"min({candidate}) FILTER (WHERE entry IS NOT NULL)")
    )
    return best_matches.selectExpr(
        quoted(column),
        "best.place.place_id",
        "best.place.search_text AS matched_text",
        "best.place.lat",
        "best.place.lon",
        f"get(array({to_sql_literals(MATCH_TYPES)}), best.doubt) AS match_kind",
        "coalesce(best.n_candidates, 0) AS n_candidates",
    )


def _build_place_index(gazetteer: DataFrame, country: str) -> DataFrame:
    """Index the places in ``country`` by match key, with the best ``entry`` and the candidate count for each key."""
    in_country = gazetteer.filter(
        f"lower(trim(substring_index(search_text, ',', -1))) = lower({literal(country)})"
    )
    candidates = in_country.selectExpr(
        "search_text",
        "regexp_replace(search_text, ',[^,]*+$', '') AS name",
        "struct(match_rank, place_id, search_text, lat, lon) AS place",
    )
    place_keys = _explode_match_keys(
        candidates.withColumn("words", places.tokenize_name("name")),
        "place",
        (col("search_text"), "exact"),
        (places.spelling_key("words"), "spelling"),
        (places.abbreviated_key("words"), "abbreviation"),
        (places.expanded_key("words"), "abbreviation"),
    )
    return place_keys.groupBy("key").agg(
        *aliased_columns(entry="min(struct(doubt, place))", n_candidates="count(*)")
    )


def _explode_match_keys(
    df: DataFrame, id_column: str, *variants: tuple[Column, str]
) -> DataFrame:
    """Explode the variants of a name into one row per distinct, non-null ``key``.

    ``doubt`` is the ``MATCH_TYPES`` index of the first variant that produces the key; lower means higher confidence.
    """
    match_type_indices = f"array({to_sql_literals(MATCH_TYPES.index(match_type) for _, match_type in variants)})"
    return (
        df.select(id_column, array(*(key for key, _ in variants)).alias("keys"))
        .selectExpr("*", "explode(array_distinct(keys)) AS key")
        .filter("key IS NOT NULL")
        .selectExpr(
            quoted(id_column),
            "key",
            f"{match_type_indices}[array_position(keys, key) - 1] AS doubt",
        )
    )


def compute_bounding_box(
    df: DataFrame, point: PointColumns, padding: float
) -> DataFrame:
    """Return one row with the bounding box of all finite coordinates, padded by ``padding`` degrees."""
    lat, lon = (finite(quoted(axis)) for axis in point)
    margin = double(padding)
    return df.selectExpr(
        f"min({lat}) - {margin} AS lat_low",
        f"max({lat}) + {margin} AS lat_high",
        f"min({lon}) - {margin} AS lon_low",
        f"max({lon}) + {margin} AS lon_high",
    )
