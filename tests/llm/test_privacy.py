"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

import pytest

from rainfare.llm.jobs import personal_data_report
from rainfare.llm.privacy.examples import generate_synthetic_examples
from rainfare.llm.privacy.redaction import SpanModel, redact, with_pii_spans
from rainfare.sources.tables import read_table_with_file_schema
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import table


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.fit(generate_synthetic_examples(spark))


def find_validated_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def test_validated_spans_match_regex_reference(spark, model):
    fragments = [
        *" .-+@(\n1a",
        "😀",
        "é",
        "a@b.co",
        "10.0.0.1",
        "256",
        "00007",
        "4111111111111111",
        "+1 (202) 555-0143",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    for row in (
        with_pii_spans(table(spark, list(enumerate(texts))), model)
        .select("text", "spans")
        .collect()
    ):
        assert [
            span[:3] for span in row.spans if span.certain
        ] == find_validated_pii_spans(row.text)


def test_model_redacts_obfuscated_pii_and_ignores_hard_negatives(spark, model):
    expected = {
        "😀 ann@example.com, or bob [at] example [dot] org.": "😀 [EMAIL], or [EMAIL].",
        "Ring (202) 555-0143 today": "Ring [PHONE] today",
        "so +1 (605) 555-0105 4111111111111111 then": "so [PHONE] [CARD] then",
        "Amex 3782 822463 10005 from 2001:db8:85a3::8a2e": "Amex [CARD] from [IP]",
        "Meet at noon.Then at 12:30:45 see version 3.2.901.4": None,
        "Order 2025550143 shipped in 1990-2020, ISBN 9780306406157": None,
        "Licensed under CC BY-NC 4.0.": None,
    }
    docs = table(spark, list(enumerate(expected)))
    result = redact(docs, model)
    assert_same_rows(
        result.select("text"),
        [(redacted or text,) for text, redacted in expected.items()],
    )
    assert result.columns == docs.columns and "Python" not in get_physical_plan(result)


def test_national_phone_numbers_are_fully_redacted_and_context_keywords_match_whole_words(
    spark, model
):
    expected = {
        "Mobile: 07700 900123": "Mobile: [PHONE]",
        "Llámame al 612 34 56 78 mañana": "Llámame al [PHONE] mañana",
        "Just call 1-800-555-0199 now": "Just call [PHONE] now",
        "From abroad, dial 0044 20 7946 0958.": "From abroad, dial [PHONE].",
        "Our telephone is 555-0142.": "Our telephone is [PHONE].",
        "It weighs 900-1200 grams.": None,
        "They tell us that 299 792 458 is the speed of light.": None,
        "The cardinal counted 4111111111111112 grains.": None,
    }
    result = redact(table(spark, list(enumerate(expected))), model)
    assert_same_rows(
        result.select("text"),
        [(redacted or text,) for text, redacted in expected.items()],
    )


def test_precision_and_recall_on_held_out_examples(spark, model):
    rows = with_pii_spans(
        generate_synthetic_examples(spark, 1500, first=10**6),
        model,
        spans_column="found",
    ).collect()
    expected, predicted = (
        {(i, *span[:3]) for i, row in enumerate(rows) for span in row[name]}
        for name in ("spans", "found")
    )
    assert len(expected & predicted) > 0.95 * len(expected) and len(
        expected & predicted
    ) > 0.93 * len(predicted)


def test_handles_edge_cases_and_very_long_texts(spark, model):
    expected = {
        None: None,
        "": "",
        "1.2.3.4 é " * 20_000: "[IP] é " * 20_000,
        "a@" + "b." * 50_000: "[EMAIL].",
    }
    expected |= {text: text for text in ("a" * 300_000 + "@", "7" * 300_000)}
    docs = table(spark, [(None, text) for text in expected] + [(1, "a@b.co")] * 2)
    assert_same_rows(
        redact(docs, model).select("text"),
        [(text,) for text in [*expected.values(), *["[EMAIL]"] * 2]],
    )
    assert redact(docs.limit(0), model).collect() == []


def test_untrained_model_redacts_only_validated_spans(spark):
    untrained_model = SpanModel.fit(generate_synthetic_examples(spark, 0))
    assert (
        redact(table(spark, [(1, "a@b.co (202) 555-0143")]), untrained_model)
        .first()
        .text
        == "[EMAIL] (202) 555-0143"
    )


def test_job_reports_validated_spans_without_shuffle(spark, medium_dir):
    expected = []
    for doc_id, text in collect_rows(
        read_table_with_file_schema(spark, medium_dir, "documents").select(
            "doc_id", "text"
        )
    ):
        spans = find_validated_pii_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    report = personal_data_report(spark, medium_dir)
    assert_same_rows(report.drop("spans"), expected)
    assert "Exchange" not in get_physical_plan(report)
