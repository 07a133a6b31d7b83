from functools import cache

from hypothesis import given, settings
from hypothesis import strategies as st

from rainfare.llm.formats.token_trees import (
    TokenTree,
    Vocabulary,
    apply_edit_log,
    with_token_trees,
)
from rainfare.sources.tables import create_local_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, table

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    "\x1c",
    "the",
    "re",
    "'",
    "'s",
    "ll",
    "12",
    ".",
    "é",
    "日本",
    "😀",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@cache
def tokenizer():
    vocabulary = Vocabulary.load()
    encoding = vocabulary.encoding()
    return (
        vocabulary,
        vocabulary.counter(),
        lambda text: len(encoding.encode_ordinary(text or "")),
    )


@settings(max_examples=400)
@given(
    TEXT_STRATEGY,
    st.lists(
        st.tuples(st.integers(0, 99), st.integers(0, 20), TEXT_STRATEGY), max_size=6
    ),
    st.integers(1, 12),
)
def test_tree_token_count_matches_full_encoding_after_each_edit(
    text, edits, leaf_chars
):
    _, count_tokens, reference_count = tokenizer()
    tree = TokenTree.build(text, count_tokens, leaf_chars)
    assert tree.tokens[1] == reference_count(text)
    for offset, length, inserted in edits:
        start = offset % (len(text) + 1)
        text = tree.edit(
            text,
            start,
            min(start + length, len(text)),
            inserted,
            count_tokens,
            leaf_chars,
        )
        assert (tree.chars[1], tree.tokens[1]) == (len(text), reference_count(text))


def test_edit_log_updates_saved_trees_incrementally(spark, tmp_path):
    vocabulary, _, reference_count = tokenizer()
    long_text = generate_text(1, 100_000)
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "<|endoftext|>"),
        (4, "<|endoftext|>"),
        (5, None),
        (None, "a b"),
    ]
    docs = table(spark, rows)
    with_token_trees(docs, vocabulary).write.parquet(f"{tmp_path}/trees")
    saved_df = spark.read.parquet(f"{tmp_path}/trees")
    assert_same_rows(
        saved_df.select("doc_id", "token_tree.n_tokens"),
        [(i, reference_count(text)) for i, text in rows],
    )

    edit_log = [
        (1, 2, 300_000, 300_009, None),
        (1, 1, 5, None, " new"),
        (2, 1, -4, 99, "Hello"),
        (4, 1, None, 2, "x"),
    ]
    edit_log = create_local_df(
        spark, edit_log, "doc_id long, step int, start long, end long, inserted string"
    )
    result = apply_edit_log(saved_df, edit_log, vocabulary)
    after_first_edit = long_text[:5] + " new" + long_text[5:]
    rows[:2] = (1, after_first_edit[:300_000] + after_first_edit[300_009:]), (
        2,
        "Hello",
    )
    expected = [(i, text, reference_count(text)) for i, text in rows]
    assert_same_rows(result.select("doc_id", "text", "token_tree.n_tokens"), expected)
    assert result.selectExpr("sum(token_tree.encoded_chars)").first()[0] < 1200
    assert set(docs.columns) < set(result.columns)


def test_long_edit_log_is_applied_in_batches(spark):
    vocabulary, _, reference_count = tokenizer()
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(4)}
    docs = with_token_trees(table(spark, [*texts.items(), (None, "a b")]), vocabulary)
    edit_log = [(None, 0, 0, 1, "x"), (99, 0, 0, 1, "x")]
    for doc_id, n_edits in enumerate((250, 100, 101)):
        for step in range(n_edits):
            start = step * 37 % 500
            edit_log.append((doc_id, 1000 * step, start, start + 2, f" {step}"))
            texts[doc_id] = (
                f"{texts[doc_id][:start]} {step}{texts[doc_id][start + 2 :]}"
            )
    edit_log = table(
        spark, edit_log, "doc_id long, step int, start long, end long, inserted string"
    )
    result = apply_edit_log(docs, edit_log, vocabulary, edits_at_once=100)
    expected = [
        (doc_id, text, reference_count(text))
        for doc_id, text in [*texts.items(), (None, "a b")]
    ]
    assert_same_rows(result.select("doc_id", "text", "token_tree.n_tokens"), expected)
    assert result.columns == docs.columns


def test_handles_empty_table(spark):
    vocabulary = tokenizer()[0]
    edit_log = create_local_df(
        spark, [], "doc_id long, step int, start long, end long, inserted string"
    )
    assert (
        apply_edit_log(
            with_token_trees(table(spark, []), vocabulary), edit_log, vocabulary
        ).collect()
        == []
    )
