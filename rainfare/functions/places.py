"""Normalize place names into gazetteer search strings and join keys that match across spelling variants."""

import unicodedata
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

from rainfare.functions.expressions import literal, to_sql_literals, quoted

# Common abbreviations in English place names.
ABBREVIATIONS = {
    "aerodrome": "aero",
    "airfield": "afld",
    "airport": "ap",
    "creek": "ck",
    "crossing": "xing",
    "fort": "ft",
    "harbour": "hbr",
    "headquarters": "hq",
    "island": "is",
    "lake": "lk",
    "lower": "lwr",
    "mount": "mt",
    "north": "nth",
    "port": "pt",
    "saint": "st",
    "south": "sth",
    "upper": "upr",
}

# Suffixes that describe the type of weather site rather than its locality.
SITE_WORDS = (
    "aero",
    "aerodrome",
    "airfield",
    "airport",
    "aws",
    "gauge",
    "hq",
    "met",
    "raaf",
    "station",
)

# Maps lowercase Latin letters with an accent or stroke to their ASCII base letter.
_UNACCENTED_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
} | {"đ": "d", "ł": "l", "ø": "o"}

_FIRST_INNER_CAPITAL = r"(?s)\A(.\P{Lu}*+)(\p{Lu})"
_CAMEL_CASE_BOUNDARY = r"\p{Ll}(?=\p{Lu})|\p{Lu}(?=\p{Lu}\p{Ll})"
_WORD = r"[\p{L}\p{N}]+"
_DIACRITICS_AND_APOSTROPHES = r"[\p{M}'’]"
_TRAILING_QUALIFIER = r'(?s)(?<=.)[,("].*'


def insert_space_before_inner_capital(column: str) -> Column:
    """The name with a space before its first inner capital: ``CapeTarvoBay`` gives ``Cape TarvoBay``."""
    return expr(
        f"regexp_replace({quoted(column)}, {literal(_FIRST_INNER_CAPITAL)}, '$1 $2')"
    )


def search_text(column: str, country: str) -> Column:
    """Format a place name as ``<spaced name>, <country>`` to match the gazetteer's entries."""
    return concat(insert_space_before_inner_capital(column), lit(f", {country}"))


def tokenize_name(column: str) -> Column:
    """Split a name into lowercase, unaccented tokens at spaces, punctuation and camel-case boundaries."""
    return expr(_words(quoted(column)))


def extract_locality_words(column: str) -> Column:
    """Tokenize a name, dropping trailing qualifiers such as ``, old site`` and site-type suffixes."""
    words = _words(
        f"regexp_replace({quoted(column)}, {literal(_TRAILING_QUALIFIER)}, '')"
    )
    site_suffix_pattern = literal(rf"(?: (?:{'|'.join(SITE_WORDS)})\b)++$")
    return expr(
        f"split(regexp_replace(array_join({words}, ' '), {site_suffix_pattern}, ''), ' ')"
    )


def spelling_key(words_column: str) -> Column:
    """Concatenate the tokens into a join key that ignores spacing."""
    return _build_match_key(quoted(words_column))


def abbreviated_key(words_column: str) -> Column:
    """Build a join key with known words abbreviated: ``Mount Tarvo`` becomes ``mttarvo``."""
    return _build_match_key(_replace_words_sql(quoted(words_column), ABBREVIATIONS))


def expanded_key(words_column: str) -> Column:
    """Build a join key with known abbreviations expanded: ``Mt. Tarvo`` becomes ``mounttarvo``."""
    return _build_match_key(
        _replace_words_sql(
            quoted(words_column),
            {abbreviation: word for word, abbreviation in ABBREVIATIONS.items()},
        )
    )


def _words(name: str) -> str:
    lowercased = (
        f"lower(regexp_replace({name}, {literal(_CAMEL_CASE_BOUNDARY)}, '$0 '))"
    )
    unaccented = f"translate({lowercased}, '{''.join(_UNACCENTED_LETTERS)}', '{''.join(_UNACCENTED_LETTERS.values())}')"
    return f"regexp_extract_all(regexp_replace({unaccented}, {literal(_DIACRITICS_AND_APOSTROPHES)}, ''), {literal(_WORD)}, 0)"


def _replace_words_sql(words: str, replacements: Mapping[str, str]) -> str:
    replacement_map = (
        f"map({to_sql_literals(chain.from_iterable(replacements.items()))})"
    )
    return f"transform({words}, word -> coalesce(try_element_at({replacement_map}, word), word))"


def _build_match_key(words: str) -> Column:
    """Concatenate the tokens. An empty key becomes null, so names without letters or digits never match."""
    return expr(f"nullif(array_join({words}, ''), '')")
