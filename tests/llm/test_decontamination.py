import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rainfare.llm.core.words import Words
from rainfare.llm.filters.decontamination import (
    LeakRules,
    lcs_length,
    drop_contaminated,
    find_leaks,
    count_shared_ngram_words,
)
from rainfare.llm.filters.latent import LatentIndex, TermWeights, terms_of
from rainfare.llm.jobs import contamination_report
from rainfare.sources.tables import read_table_with_file_schema, create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import replace_random_words, generate_text, table, words

ITEM_SCHEMA = "item_id long, text string"


@settings(max_examples=200)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    lengths = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            lengths[i + 1, j + 1] = max(
                lengths[i, j] + (a == b), lengths[i, j + 1], lengths[i + 1, j]
            )
    assert lcs_length(first, second) == lengths[-1, -1]


@settings(max_examples=200)
@given(st.lists(st.integers(0, 2)), st.lists(st.integers(0, 2)), st.integers(1, 4))
def test_shared_ngram_word_count_matches_brute_force(first, second, ngram_size):
    match_starts = [
        start
        for start in range(len(first) - ngram_size + 1)
        if bytes(first[start : start + ngram_size]) in bytes(second)
    ]
    expected = sum(
        any(start <= position < start + ngram_size for start in match_starts)
        for position in range(len(first))
    )
    assert count_shared_ngram_words(first, second, ngram_size) == expected


def test_randomised_svd_approximates_exact_svd(spark):
    passages = [generate_text(seed, 30) for seed in range(300)]
    items = [generate_text(seed, 20) for seed in range(500, 540)]
    hashes = [Words.normalized(pa.array([text])).hashes() for text in passages + items]
    passages_df = create_local_df(spark, zip(passages), "text string").repartition(4)
    _, index = LatentIndex.fit(
        passages_df,
        TermWeights.count(passages_df),
        [[hashes[0][:6]], hashes[300:]],
        rank=10,
        passes=2,
    )

    terms = np.unique(terms_of(np.concatenate(hashes)))
    has_term = np.array(
        [np.isin(terms, terms_of(word_hashes)) for word_hashes in hashes]
    )
    matrix = has_term * (1 + np.log(301 / (1 + has_term[:300].sum(axis=0))))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True) * np.sqrt(
        [[300]] * 300 + [[40]] * 40
    )
    matrix = matrix[:, has_term[300:].any(axis=0)]
    assert np.sum((matrix @ index.basis) ** 2) > 0.93 * np.sum(
        np.linalg.svd(matrix, compute_uv=False)[:10] ** 2
    )


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    items = [generate_text(seed, 15 + seed % 45) for seed in range(600)]
    leaked_texts = [
        replace_random_words(item, i, len(item.split()) // 4) if i % 2 else item.upper()
        for i, item in enumerate(items)
    ]
    rows = [
        (i, f"{generate_text(1000 + i, i % 90)} {text}, {generate_text(2000 + i, 50)}")
        for i, text in enumerate(leaked_texts)
    ]
    rows += [(i, generate_text(3000 + i, 300)) for i in range(600, 1200)]
    leaks = find_leaks(
        table(spark, rows), table(spark, list(enumerate(items)), ITEM_SCHEMA)
    ).collect()
    assert all(leak.doc_id == leak.item_id for leak in leaks)
    assert {leak.doc_id for leak in leaks if leak.overlap == 1} == set(range(0, 600, 2))
    assert len(leaks) >= 594


def test_detects_reordered_clauses_and_long_excerpts_but_not_short_excerpts_or_reversed_words(
    spark,
):
    items = [words(seed, 36) for seed in range(40)]
    leaked = [
        (i, text)
        for i, item in enumerate(items)
        for text in (item[24:] + item[12:24] + item[:12], item[:18])
    ]
    clean_texts = [text for item in items for text in (item[5:17], item[::-1])]
    texts = [text for _, text in leaked] + clean_texts
    rows = [
        (i, " ".join(words(100 + i, 60 + i) + text + words(900 + i, 60)))
        for i, text in enumerate(texts)
    ]
    leaks_df = find_leaks(
        table(spark, rows),
        table(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA),
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        list(enumerate(item_id for item_id, _ in leaked)),
    )


def test_detects_13_gram_overlap_regardless_of_word_frequency(spark):
    common_words = [f"common{i}" for i in range(13)]
    item = [f"rare{i}" for i in range(46)]
    item[20:20] = common_words
    texts = [words(i, i) + common_words + words(100 + i, i % 3 * 20) for i in range(40)]
    texts += [words(i, 9) + common_words[::-1] for i in range(300)] + [
        common_words[:12],
        common_words[12:],
        common_words[1:],
    ]
    docs_df = table(spark, list(enumerate(map(" ".join, texts))))
    leaks = find_leaks(
        docs_df, table(spark, [(1, " ".join(item))], ITEM_SCHEMA)
    ).collect()
    assert {leak.doc_id for leak in leaks} == set(range(40))
    assert min(leak.cosine for leak in leaks) < LeakRules().min_cosine


def test_detects_leaks_across_chunk_boundaries_and_in_unsegmented_text_and_warns_on_short_items(
    spark,
):
    # The questions are synthetic test data.
    item = words(1, 140)
    chinese = "哪一条河流经过这座古老的城市？"
    thai = "แม่น้ำสายใดไหลผ่านเมืองเก่าแห่งนี้มากที่สุด"
    benchmark_df = table(
        spark,
        [(1, " ".join(item)), (2, chinese), (3, thai), (4, "ba de"), (5, "")],
        ITEM_SCHEMA,
    )
    leaked = [
        (1, " ".join(words(100 + i, 30) + item[i : i + 13] + words(300 + i, 30)))
        for i in range(128)
    ]
    leaked += [(2, f"老师今天问{chinese}没有人回答"), (3, f"ครูถามว่า{thai}ในวันนี้")]
    docs_df = table(
        spark,
        list(
            enumerate(
                [
                    *(text for _, text in leaked),
                    "ba de",
                    "这座城市很大",
                    "เมืองนี้สวยมาก",
                ]
            )
        ),
    )
    with pytest.warns(RuntimeWarning, match="^1 benchmark item.*item 4$"):
        leaks_df = find_leaks(docs_df, benchmark_df)
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        list(enumerate(item_id for item_id, _ in leaked)),
    )


def test_loose_paraphrase_is_a_leak_only_if_answer_is_present(spark):
    question = generate_text(1, 40)
    docs_df = table(
        spark,
        [
            (1, replace_random_words(question, 1, 16) + " It is Forty-two."),
            (2, replace_random_words(question, 1, 16)),
            (3, "forty two"),
        ],
    )
    benchmark_df = table(
        spark, [(7, question, "forty two")], f"{ITEM_SCHEMA}, solution string"
    )
    leaks_df = find_leaks(docs_df, benchmark_df, answer_column="solution")
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "overlap", "has_answer"),
        [(1, 7, 0.6, True)],
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    item = generate_text(1, 30)
    long_item = generate_text(2, 500)
    benchmark_df = table(
        spark,
        [(1, item), (1, item), (None, long_item), (3, None), (4, ""), (5, "ba de")],
        ITEM_SCHEMA,
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "ba de"),
        (3, "ba de"),
        (None, generate_text(4, 99)),
    ]
    docs_df = table(
        spark,
        [
            *clean_rows,
            (None, item),
            (3, item),
            (5, f"{generate_text(3, 200_000)} {item}"),
            (6, long_item[900:2000]),
        ],
    )
    decontaminated_df = drop_contaminated(docs_df, benchmark_df, LeakRules(rank=32))
    assert decontaminated_df.columns == docs_df.columns
    assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert (
        find_leaks(docs_df.limit(0), benchmark_df).count()
        == find_leaks(docs_df, benchmark_df.limit(0)).count()
        == 0
    )


def test_large_benchmark_falls_back_to_join_and_drops_same_rows(spark):
    items = [generate_text(seed, 25) for seed in range(30)]
    clean_rows = [
        (1, None),
        (2, ""),
        *((i, generate_text(100 + i, 80)) for i in range(30)),
    ]
    docs_df = table(
        spark,
        [
            *clean_rows,
            *(
                (i or None, f"{generate_text(200 + i, 40)} {item}")
                for i, item in enumerate(items)
            ),
        ],
    )
    benchmark_df = table(spark, list(enumerate(items)), ITEM_SCHEMA)
    for max_panels, expect_join in ((3, False), (2, True)):
        decontaminated_df = drop_contaminated(
            docs_df,
            benchmark_df,
            LeakRules(panel_queries=10, panels_at_once=max_panels),
        )
        assert (
            "Join" in decontaminated_df._jdf.queryExecution().optimizedPlan().toString()
        ) == expect_join
        assert decontaminated_df.columns == docs_df.columns
        assert_same_rows(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()


def test_contamination_report_matches_substring_search(spark, medium_dir):
    tables = (
        collect_rows(read_table_with_file_schema(spark, medium_dir, name))
        for name in ("documents", "benchmark")
    )
    docs, items = (
        [(row[0], " ".join(re.findall(r"\w+", row[1].lower()))) for row in rows]
        for rows in tables
    )
    item_ids_by_doc = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in docs
    }
    report_df = contamination_report(spark, medium_dir).select(
        "doc_id", "contaminated", "item_ids"
    )
    assert_same_rows(
        report_df,
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in item_ids_by_doc.items()
        ],
    )
