import hashlib
import os
import re
import tracemalloc
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainfare.llm.dedup.induced_sort import iter_sorted_suffixes
from rainfare.llm.dedup.repeats import remove_repeated_substrings
from rainfare.llm.dedup.spill import Tape
from rainfare.llm.jobs import repeated_passage_report
from rainfare.sources.tables import read_table_with_file_schema
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import replace_random_words, generate_text, table


def brute_force_remove_repeats(rows, min_length):
    rows, first_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@settings(max_examples=150)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 5),
    st.integers(1, 9),
    st.sampled_from([8, 2048, 2**20]),
)
def test_induced_sort_returns_suffix_order_and_lcp_lengths(
    pattern, repeats, max_prefix, memory_bytes
):
    text = pattern * repeats
    chunks = list(
        iter_sorted_suffixes(
            np.array(text + [0] * (max_prefix + 1), np.uint16),
            4,
            max_prefix,
            memory_bytes,
        )
    )
    positions, lcp_lengths = (np.concatenate(parts).tolist() for parts in zip(*chunks))
    assert positions == sorted(
        range(len(text) + 1), key=lambda start: text[start:], reverse=True
    )
    expected_lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(positions)
    ]
    assert lcp_lengths[1:] == [
        min(length, max_prefix) for length in expected_lcp_lengths
    ]


def test_sorts_shard_much_larger_than_memory_budget():
    data = generate_text(1, 250_000).encode()
    memory_bytes = 2**19
    text = Tape(np.uint16, memory_bytes)
    text.append(np.frombuffer(data + bytes(21), np.uint8))
    tracemalloc.start()
    n_suffixes, previous_sample = 0, b"\xff"
    for positions, _ in iter_sorted_suffixes(text.finish(), 128, 20, memory_bytes):
        samples = [
            previous_sample,
            *(data[start : start + 200] for start in positions[::50]),
        ]
        assert samples == sorted(samples, reverse=True)
        n_suffixes = n_suffixes + len(positions)
        previous_sample = samples[-1]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_suffixes == len(data) + 1
    assert peak_bytes < 8 * len(data)


@pytest.mark.parametrize("size", [1, 7, 50])
def test_removal_matches_brute_force_with_skew_and_edge_cases(spark, size):
    base_text = generate_text(1, 120)
    boilerplate = "Ünïcode notice: " + generate_text(2, 14)
    long_text = generate_text(3, 12_000)
    texts = [
        f"{generate_text(seed, seed % 20)} {boilerplate} {generate_text(seed + 100, 9)}"
        for seed in range(10, 70)
    ]
    texts += [
        base_text,
        base_text,
        *(replace_random_words(base_text, seed, 3) for seed in range(8)),
        long_text,
        long_text[30_000:34_000],
        "a" * 300,
        "a" * 60,
    ]
    texts += [
        base_text[:49],
        base_text[100:150],
        generate_text(4, 20) * 3,
        "ab" * 25,
        "x" + "q" * 30,
        "q" * 30 + "y",
        "q" * 60,
        None,
        "",
    ]
    rows = [
        *enumerate(texts, -5),
        (None, base_text),
        (900, generate_text(5, 30)),
        (900, generate_text(5, 30)),
        (900, base_text),
    ]
    result = remove_repeated_substrings(
        table(spark, rows),
        size,
        block_bytes=16_000,
        memory_bytes=2**18,
        occurrences_per_shard=8,
    )
    assert_same_rows(result, brute_force_remove_repeats(rows, size))


def test_job_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        read_table_with_file_schema(spark, small_dir, "documents").select(
            "doc_id", "text"
        )
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_remove_repeats(rows, 50)
    ]
    assert_same_rows(repeated_passage_report(spark, small_dir), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, rows):
    assert_same_rows(
        remove_repeated_substrings(table(spark, rows)),
        brute_force_remove_repeats(rows, 50),
    )
