"""High-confidence PII rules, candidate span patterns, and the features used to classify candidates."""

from rainfare.functions.expressions import array, literal
from rainfare.llm.privacy.spans import digits, luhn_sum_sql, regex_spans_sql

PII_KINDS = ("email", "ip", "card", "phone")

_N_DIGITS = f"length({digits('span.value')})"
_PASSES_LUHN = f"{luhn_sum_sql('span.value')} % 10 = 0"
_HAS_VALID_OCTETS = (
    "forall(regexp_extract_all(span.value, '[0-9]+', 0), part -> double(part) <= 255)"
)

# A regex and a validation predicate for each PII kind. The lookbehinds and possessive quantifiers do not affect what
# matches: they prevent quadratic backtracking and stack overflows on long runs of letters or digits.
_HIGH_CONFIDENCE_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _HAS_VALID_OCTETS),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"{_N_DIGITS} BETWEEN 16 AND 19 AND {_PASSES_LUHN}",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"{_N_DIGITS} BETWEEN 8 AND 15"),
}

_AT = r"(?: ?@ ?| ?[\[(](?i:at)[\])] ?| (?i:at) )"
_DOT = r"(?:\.| ?[\[(](?i:dot)[\])] ?| (?i:dot) )"
_COUNTRY_CODE = r"(?:\+\d{1,3}[ .-]?|(?:00\d{1,3}|1)[ .-])"
# High-recall patterns. They also match times, versions, order numbers and prose, and their matches may overlap.
_CANDIDATE_GENERATORS = (
    (
        "email",
        rf"(?<![\p{{L}}\d._%+-])[\p{{L}}\d._%+-]++{_AT}[\p{{L}}\d-]++(?:{_DOT}[\p{{L}}\d-]++){{1,5}}+(?!{_AT})",
    ),
    ("ip", r"(?<!\d)\d{1,3}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    ("ip", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){1,7}(?!\w)"),
    ("card", r"(?<!\d)\d{13,19}(?!\d)"),
    ("card", r"(?<!\d)\d{4}([ .-])\d{4,6}(?:\1\d{4,5}){1,2}(?!\d)"),
    (
        "phone",
        rf"(?<![\w+]){_COUNTRY_CODE}?(?:\(\d{{2,5}}\)|\d{{2,5}})[ ./-]?\d{{3,4}}[ .-]?\d{{3,4}}(?!\d)",
    ),
    (
        "phone",
        r"(?<!\w)(?:\d{2,3}([ .-])\d\d(?:\1\d\d){2,3}|(?<![\d)][ .-])\d{3}-\d{4})(?!\d)",
    ),
)
# Every span contains a match for this pattern, so one cheap search rules out most texts.
PREFILTER_PATTERN = r"[0-9@:\[(]| (?i:dot) "


def _regex_feature_sql(field: str, pattern: str) -> str:
    return f"int(span.{field} RLIKE {literal(pattern)})"


def _context_keyword_sql(keywords: str) -> str:
    """Return SQL that flags a keyword in the context before the span. A ``*`` matches any word suffix."""
    alternation = keywords.replace(" ", "|").replace("*", r"\p{L}*")
    return _regex_feature_sql(
        "before", rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})"
    )


FEATURES = {
    **{f"is_{kind}": f"int(span.kind = '{kind}')" for kind in PII_KINDS},
    "length": "length(span.value)",
    "digits": _N_DIGITS,
    "groups": "regexp_count(span.value, '[0-9A-Za-z]+')",
    "first_digit": f"coalesce(try_cast(left({digits('span.value')}, 1) AS int), -1)",
    "passes_luhn": f"int({_N_DIGITS} BETWEEN 13 AND 19 AND {_PASSES_LUHN})",
    "parts_are_bytes": f"int({_HAS_VALID_OCTETS})",
    "has_plus": _regex_feature_sql("value", r"^\+"),
    "has_brackets": _regex_feature_sql("value", r"[\[(]"),
    "has_at_sign": _regex_feature_sql("value", "@"),
    "spells_dot": _regex_feature_sql("value", r"(?i)\bdot\b"),
    "has_wide_hex": _regex_feature_sql("value", r"^\p{XDigit}{4}:"),
    "has_phone_grouping": _regex_feature_sql(
        "value", r"(?:^|\D)\d{3}\)?[ .-]\d{3}[ .-]\d{4}$"
    ),
    "has_common_domain": _regex_feature_sql(
        "value", r"(?i)\b(?:com|org|net|edu|gov|io|info|uk|de|fr|es)$"
    ),
    "contact_cue": _context_keyword_sql(
        "phone* t[eé]l t[eé]l[eé][fp]* call* dial m[oó][bv]il* fax cell ll[aá]m* appel* ruf* contact* kontakt* "
        "mail* e-?mail* write correo"
    ),
    "card_cue": _context_keyword_sql(
        "cards? visa mastercard amex credit debit paid karte kreditkarte carte tarjeta"
    ),
    "network_cue": _context_keyword_sql(
        "ip ipv host* server* client* address* login connect* ping"
    ),
    "other_cue": _context_keyword_sql(
        "order* invoice* isbn serial tracking ref reference* version* release* build item* ticket* total price* "
        "time* score* pages? pp"
    ),
    "continues_before": _regex_feature_sql("before", r"(?:[\w$€£#=/]|\w[.-])$"),
    "continues_after": _regex_feature_sql("after", r"^(?:[\w%/]|[.,-]\d)"),
}


def high_confidence_spans_sql(text: str) -> str:
    """Return SQL for the spans that can be identified as PII from their format alone."""
    spans_per_rule = (
        f"filter({regex_spans_sql(text, pattern, kind)}, span -> {predicate})"
        for kind, (pattern, predicate) in _HIGH_CONFIDENCE_RULES.items()
    )
    return f"flatten({array(spans_per_rule)})"


def candidate_spans_sql(text: str) -> str:
    """Return SQL for all spans that match any candidate pattern."""
    return f"flatten({array(regex_spans_sql(text, pattern, kind) for kind, pattern in _CANDIDATE_GENERATORS)})"


def feature_array_sql() -> str:
    """Return SQL for the ``FEATURES`` array of a candidate named ``span``."""
    return array(f"double({feature})" for feature in FEATURES.values())
