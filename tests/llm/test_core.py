import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rainfare.llm.core.arrays import stable_argsort, segment_sum_rows
from rainfare.llm.core.components import connected_components
from rainfare.llm.core.groups import salted_join
from rainfare.llm.core.sampling import collect_labelled_sample
from rainfare.llm.core.words import Words
from rainfare.session import session_settings
from rainfare.sources.tables import create_local_df
from tests.llm.corpus import components


@settings(max_examples=200)
@given(
    st.lists(st.none() | st.text("aAbÉ\0 \t\n\x0b\x1c\xa0.", max_size=40), min_size=1)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    words = Words.verbatim(pa.array(texts, pa.string()))
    assert words.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_normalized_words_ignore_case_and_punctuation():
    hashes = Words.normalized(
        pa.array(["«École», DON’T—stop!", "école don t stop"])
    ).hashes()
    assert hashes[:4].tolist() == hashes[4:].tolist()


def test_array_helpers_match_numpy_reference():
    rng = np.random.default_rng(0)
    for upper_bound in (3, 2**20, 2**62):
        keys = rng.integers(upper_bound, size=500)
        assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    matrix = rng.random((50, 128))
    lengths = np.array([0, 3, 5000, 1, 3, 0])
    row_indices = rng.integers(50, size=lengths.sum())
    expected = [
        matrix[segment].sum(axis=0)
        for segment in np.split(row_indices, np.cumsum(lengths)[:-1])
    ]
    np.testing.assert_allclose(segment_sum_rows(matrix, row_indices, lengths), expected)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-10, 14), 24)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (7000, 7000),
    ]
    components_df = connected_components(
        create_local_df(spark, [*edges, (None, 3)], "x long, y long")
    )
    expected = components([node for edge in edges for node in edge], edges)
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_salted_join_spreads_hot_key_across_partitions(spark, no_broadcasts):
    facts_df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = salted_join(
        facts_df,
        spark.range(3000).selectExpr("id AS key", "-id AS value"),
        "key",
        "id",
        "left",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = joined_df.selectExpr(
            "key", "value", "spark_partition_id() AS task"
        ).collect()
    assert len(rows) == 6000 and all(
        row.value == (-row.key if row.key < 3000 else None) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_labelled_sample_respects_size_limits_and_balances_labels(spark):
    df = spark.range(3000).selectExpr(
        "id", "lpad(string(id), 10) AS text", "int(id % 10 = 0) AS label"
    )
    assert len(collect_labelled_sample(df, df, 200, 555)) == 55
    label_counts = Counter(
        collect_labelled_sample(df, df, 200, 10**6)["label"].to_pylist()
    )
    assert label_counts.total() == 200 and min(label_counts.values()) > 75
