"""Synthetic PII training examples for use when no annotated texts are available. All values are fictitious."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.expressions import array, literal, to_sql_literals, struct
from rainfare.llm.privacy.spans import luhn_sum_sql

# Template placeholders: "#" any digit, "!" a digit from 2 to 9, "%" a hex digit, "~" a few letters, "?" a check digit.
_NEUTRAL_PREFIXES = ("", "~ ~ ", "~. ", "~ ~, ~ ", "~ and ~ ")
_SUFFIXES = ("", " ~ ~.", ". ~ ~", ", ~", "\n~")
_REFERENCE_PREFIXES = (
    "Order ",
    "invoice no. ",
    "Serial: ",
    "tracking number ",
    "Ref ",
    "item ",
    "ticket ",
    "id=",
    "~/",
)

# Each entry is (PII kind, value templates, prefix templates). The kind is None for hard negatives.
_TEMPLATE_FAMILIES = (
    (
        "email",
        (
            "~.~@~.com",
            "~#@~.~",
            "~ [at] ~ [dot] org",
            "~(at)~.net",
            "~ at ~ dot com",
            "~ @ ~.de",
            "~é~@~ü.fr",
        ),
        ("Write to ", "E-mail: ", "Kontakt: ", *_NEUTRAL_PREFIXES),
    ),
    (
        "ip",
        (
            *("1##.!#.#.1##", "!#[.]1##[.]!#[.]#"),
            *(
                "2001:db8:%%%%::%%%",
                "fe80::%%%%:%%%%",
                "2001:db8:%%:%:%%%%:%%%:%%%%:%%",
            ),
        ),
        ("IP ", "login from ", "server ", *_NEUTRAL_PREFIXES),
    ),
    (
        "card",
        (
            "4##############?",
            "4### #### #### ###?",
            "5###.####.####.###?",
            "37## ###### ####?",
            "34############?",
        ),
        ("Card: ", "paid with ", "Kreditkarte ", *_NEUTRAL_PREFIXES),
    ),
    (
        "card",
        ("4###########?", "36###########?", "4### #### #### ####", "5###############"),
        ("Visa ", "card number "),
    ),
    (
        "phone",
        (
            "(!##) 555-####",
            "!##-555-####",
            "!##.555.####",
            "+1 (!##) 555-####",
            "+!# !## ### ###",
            "0! ## ## ## ##",
        ),
        ("Call ", "Tel. ", "Fax: ", *_NEUTRAL_PREFIXES),
    ),
    (
        "phone",
        (
            "0!# #### ####",
            "(0!) #### ####",
            "0!#/#######",
            "0!### ######",
            "1-8##-555-####",
            "00!# !## ### ###",
        ),
        ("Telefon ", "phone ", *_NEUTRAL_PREFIXES),
    ),
    (
        "phone",
        (
            "!##555####",
            "!## ### ###",
            "0!#########",
            "!## ## ## ##",
            "!##-####",
            "!#### ######",
        ),
        ("Call me on ", "Tél : ", "mobile ", "llama al "),
    ),
    (
        None,
        ("~ at ~.~", "~ at ~.com", "~ at ~ dot ~", "~ @ #.##", "~ at #.##"),
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        ("1#:##:##", "#:##", "%%:%%:%%:%%:%%:%%", "a::b", "9##.!##.###.#", "#.#.#.#.#"),
        _NEUTRAL_PREFIXES,
    ),
    (None, ("#.#.9##.#", "!.#.#.3##"), ("version ", "Release ", "build ", "v")),
    (
        None,
        (
            "978##########",
            "1############",
            "!###############",
            "!#############",
            "19## 19## 20## 20##",
        ),
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        (
            "1#########",
            "!#######",
            "!########",
            "19##-20##",
            "!# ### ###",
            "!#.######",
            "!# !# !# !#",
        ),
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        ("!##-1###", "!##-####", "!## !# !# !#"),
        ("pages ", "from ", *_NEUTRAL_PREFIXES),
    ),
    (
        None,
        (
            "!#########",
            "!##-###-####",
            "4###########?",
            "34############?",
            "####-####-####",
        ),
        _REFERENCE_PREFIXES,
    ),
)


def _random_choice_sql(choices: str, salt: str) -> str:
    return f"{choices}[pmod(xxhash64(id, '{salt}'), size({choices}))]"


def _fill_template_sql(templates: str, salt: str) -> str:
    random_int = f"pmod(xxhash64(id, '{salt}', i), 1000003)"
    letters = f"translate(string({random_int} + 10), '0123456789', 'aeiounrstl')"
    replacement = (
        f"CASE mark WHEN '#' THEN string({random_int} % 10) WHEN '!' THEN string({random_int} % 8 + 2) "
        f"WHEN '%' THEN lower(hex({random_int} % 16)) WHEN '~' THEN {letters} ELSE mark END"
    )
    return f"array_join(transform(split({_random_choice_sql(templates, salt)}, ''), (mark, i) -> {replacement}), '')"


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, first: int = 0
) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text`` and ground-truth ``spans``, seeded by IDs from ``first``."""
    families = array(
        struct(
            kind=f"string({literal(kind)})",
            forms=f"array({to_sql_literals(templates)})",
            leads=f"array({to_sql_literals(prefixes)})",
        )
        for kind, templates, prefixes in _TEMPLATE_FAMILIES
    )
    with_zero_check_digit = "replace(draft, '?', '0')"
    span = struct(kind="kind", start="length(lead)", end="length(lead) + length(value)")
    return (
        spark.range(first, first + count, numPartitions=1)
        .selectExpr("id", f"inline(array({_random_choice_sql(families, 'family')}))")
        .selectExpr(
            "kind",
            f"{_fill_template_sql('leads', 'lead')} AS lead",
            f"{_fill_template_sql('forms', 'value')} AS draft",
            f"{_fill_template_sql(f'array({to_sql_literals(_SUFFIXES)})', 'tail')} AS tail",
        )
        .selectExpr(
            "*",
            f"replace(draft, '?', string(pmod(-{luhn_sum_sql(with_zero_check_digit)}, 10))) AS value",
        )
        .selectExpr(
            "concat(lead, value, tail) AS text",
            f"filter(array({span}), span -> kind IS NOT NULL) AS spans",
        )
    )
