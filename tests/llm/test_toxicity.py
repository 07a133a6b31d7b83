import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rainfare.llm.filters.string_kernel import SubsequenceKernel, fit_svm
from rainfare.llm.filters.toxicity import ToxicityModel, drop_toxic, with_toxicity
from rainfare.llm.jobs import toxicity_scores
from rainfare.llm.recipes import HOLDOUT_CONDITION
from rainfare.sources.tables import read_table_with_file_schema
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text, table

# The insults and the texts containing them are synthetic test data.
INSULTS = ["numbskull", "dimwit", "blockhead"]


@pytest.fixture(scope="module")
def model(spark):
    def make_text(i):
        sentences = [generate_text(10 * i + k, 8) for k in range(5)]
        for k in range(2 * (i % 4 == 0)):
            sentences[k] += " " + random.Random(i + k).choice(INSULTS)
        return ". ".join(sentences)

    docs = table(
        spark, [*((i, make_text(i)) for i in range(400)), (400, None), (401, "")]
    )
    labels = [*((i, int(i % 4 == 0)) for i in range(402)), (None, 1), (3, None), (0, 1)]
    return ToxicityModel.fit(docs, table(spark, labels, "doc_id long, toxic int"))


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(order=4, max_gap=9, decay=0.5, power=1)],
)
def test_kernel_matches_brute_force_subsequence_counts(kernel):
    def compute_feature_vector(word):
        padded, weights = b" " + word + b" ", Counter()
        for indices in combinations(range(len(padded)), kernel.order):
            if (gaps := indices[-1] - indices[0] + 1 - kernel.order) <= kernel.max_gap:
                weights[bytes(padded[i] for i in indices)] += kernel.decay**gaps
        return {
            key: value / math.hypot(*weights.values()) for key, value in weights.items()
        }

    words = [
        word.encode() for word in ("dimwit", "dimxwit", "aaaaaaa", "aa", "größe", "wit")
    ]
    vectors = list(map(compute_feature_vector, words))
    expected = np.array(
        [
            [sum(a[key] * b.get(key, 0) for key in a) ** kernel.power for b in vectors]
            for a in vectors
        ]
    )
    np.testing.assert_allclose(
        kernel.times(pa.array(words), pa.array(words), np.eye(6)), expected, atol=1e-6
    )
    features = kernel.times(
        pa.array(words), pa.array(words), kernel.nystroem_map(pa.array(words))
    )
    np.testing.assert_allclose(features @ features.T, expected, atol=1e-4)


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=300))
    weights, bias = fit_svm(features, labels, np.ones(300))
    negative_loss_gradient = (
        2 * labels * np.maximum(0, 1 - labels * (features @ weights + bias))
    )
    np.testing.assert_allclose(
        [*weights, 0],
        [*features.T @ negative_loss_gradient, negative_loss_gradient.sum()],
        atol=1e-3,
    )


def test_detects_obfuscated_insults_and_scores_edge_cases(spark, model):
    toxic = [
        "You DIMWIT!",
        "numbxskull",
        "b.l.o.c.k.h.e.a.d",
        "what d i m w i t says",
        "blockheaad",
    ]
    toxic.append(
        ". ".join(generate_text(seed, 9) for seed in range(20_000)) + ". Dimwit"
    )
    clean = [
        None,
        "",
        "...",
        generate_text(9999, 50),
        generate_text(9999, 50),
        "z" * 100_000,
        "a dim room",
    ]
    docs = table(spark, [(None, text) for text in toxic + clean])
    assert all(
        0 <= row.score <= 1
        for row in with_toxicity(docs, model).select("score").collect()
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("text"), [(text,) for text in clean])
    assert drop_toxic(docs.limit(0), model).collect() == []


def test_detects_space_split_insults_and_toxic_phrases_of_benign_words(spark):
    # The abusive phrase is synthetic test data. Its unigrams and bigrams also appear in non-toxic texts.
    def make_text(i):
        injected = (
            ["crawl back", "back under", "under back crawl"][i % 3]
            if i % 4
            else toxic_terms[i // 4 % 4]
        )
        return ". ".join(
            f"{generate_text(10 * i + k, 8)} {injected if k < 2 else ''}"
            for k in range(4)
        )

    toxic_terms = [*INSULTS, "crawl back under"]
    model = ToxicityModel.fit_texts(
        pa.array(map(make_text, range(400))), np.arange(400) % 4 == 0
    )
    toxic = [
        "you di mwit",
        "nu mbs ku ll",
        "what a blo ckh ead says",
        "Just crawl back under!",
        "cr awl backunder",
    ]
    clean = [
        "under back crawl",
        "crawl back",
        "back under",
        "Crawl back. Under",
        "you di",
        "mwit",
        "a dim room",
    ]
    filtered_df = drop_toxic(table(spark, list(enumerate(toxic + clean))), model)
    assert_same_rows(filtered_df.select("text"), [(text,) for text in clean])


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_drops_nothing_without_toxic_training_examples(spark, labels):
    docs = table(spark, [(1, "one"), (2, "two")])
    assert (
        drop_toxic(
            docs,
            ToxicityModel.fit(docs, table(spark, labels, "doc_id long, toxic int")),
        ).count()
        == 2
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = read_table_with_file_schema(spark, medium_dir, "labels")
    scores = toxicity_scores(spark, medium_dir)
    positive_rates = dict(
        scores.filter("held_out")
        .join(labels, "doc_id")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.05

    pq.write_table(
        pq.read_table(f"{medium_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    labels.selectExpr(
        "doc_id", f"if({HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), scores)
