from itertools import combinations

import numpy as np
import pytest

from rainfare.llm.dedup.minhash import (
    SignatureIndex,
    drop_near_duplicates,
    near_duplicates,
    signature_components,
)
from rainfare.llm.jobs import near_duplicate_groups
from rainfare.sources.tables import read_table_with_file_schema, create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import components, replace_random_words, generate_text, table


def brute_force_dedup(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
            if words
        }

    shingled_docs = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingled_docs
        if doc_id is not None and shingles
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(valid_docs, 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingled_docs
    ]


@pytest.mark.parametrize(
    "index",
    [SignatureIndex(), SignatureIndex(bits=4, chunks=6, chunk_size=8, chunk_errors=2)],
)
def test_signatures_within_max_distance_always_share_a_key(index):
    rng = np.random.default_rng(0)
    for _ in range(100):
        # Worst case: all chunks but one have one more mismatch than ``chunk_errors`` allows.
        mismatch_positions = [
            start + rng.permutation(index.chunk_size)
            for start in range(0, index.length, index.chunk_size)
        ]
        mismatch_positions = rng.permutation(
            np.array(mismatch_positions)[:, : index.chunk_errors + 1].ravel()
        )[: index.max_distance]
        signatures = np.tile(
            rng.integers(2**index.bits, size=index.length, dtype=np.uint16), (2, 1)
        )
        signatures[1, mismatch_positions] ^= 1
        assert np.equal(*index.keys(signatures)).sum() == 1


def test_hamming_join_matches_signatures_iff_within_max_distance(spark):
    index = SignatureIndex()
    rng = np.random.default_rng(1)
    signatures = np.repeat(
        rng.integers(4096, size=(40, 100), dtype=np.uint16), 2, axis=0
    )
    for pair in range(40):
        signatures[
            2 * pair + 1, rng.permutation(100)[: index.max_distance + pair % 2]
        ] ^= 1
    signatures_df = create_local_df(
        spark, enumerate(map(bytes, signatures)), "id long, signature binary"
    )
    components_df = signature_components(signatures_df, index, block_rows=16)
    assert dict(components_df.collect()) == {
        2 * pair + 1: 2 * pair for pair in range(0, 40, 2)
    }


def test_groups_match_brute_force_with_large_group_and_edge_cases(spark):
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 40_000)
    distinct_words = [f"w{i}" for i in range(14)]
    edit_chain = [generate_text(3, 200)]
    for step in range(5):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = (
        [replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(90)]
        + [base_text] * 20
        + edit_chain
    )
    texts += [
        long_text,
        replace_random_words(long_text, 0, 200),
        " ".join(distinct_words),
        " ".join(distinct_words[:12]),
        " ".join(distinct_words[3:]),
    ]
    texts += [
        None,
        None,
        "",
        " \t",
        "Two  words",
        "two\nWORDS",
        "two words more",
        "É",
        "é",
    ]
    rows = [
        *zip(range(len(texts), 0, -1), texts),
        (None, base_text),
        (None, None),
        (500, "twice"),
        (500, "twice"),
    ]
    assert_same_rows(
        near_duplicates(table(spark, rows), part_documents=16),
        brute_force_dedup(rows, 5),
    )


def test_near_duplicate_groups_job_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        read_table_with_file_schema(spark, small_dir, "documents").select(
            "doc_id", "text"
        )
    )
    assert_same_rows(
        near_duplicate_groups(spark, small_dir), brute_force_dedup(rows, 4)
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs_df = table(
        spark,
        [
            (2, text),
            (1, replace_random_words(text, 1, 1)),
            (3, "x"),
            (3, "x"),
            (4, None),
            (None, "x"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (3,), (4,), (None,)])


def test_handles_empty_input_and_rejects_unsupported_threshold(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(table(spark, []), min_percent=50)
