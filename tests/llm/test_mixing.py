import numpy as np
import pytest

from rainfare.llm.filters.mixing import (
    DomainClassifier,
    MixConfig,
    fit_sampling_rates,
    resample,
    with_sampling_rates,
)
from rainfare.llm.jobs import mixing_rates
from rainfare.llm.recipes import LANGUAGE_WEIGHTS, with_balanced_rates
from rainfare.sources.tables import read_table_with_file_schema, create_local_df
from tests.comparison import get_physical_plan
from tests.llm.corpus import table, words

SCHEMA = "doc_id long, text string, topic string, source string"
SYLLABLES_BY_TOPIC = {
    "law": ["lex", "jus", "res", "pro"],
    "code": ["def", "int", "var", "pro"],
}


def make_corpus_rows():
    topics = ["code" if i % 5 == 0 else "law" for i in range(900)]
    return [
        (
            i,
            " ".join(words(i, 20 + i % 30, SYLLABLES_BY_TOPIC[topic])),
            topic,
            "web" if i % 3 else "books",
        )
        for i, topic in enumerate(topics)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    docs_df = table(spark, make_corpus_rows(), SCHEMA)
    return DomainClassifier.fit(docs_df, docs_df.where("doc_id < 200"), "topic")


def make_membership_df(spark, token_counts, memberships):
    return create_local_df(
        spark,
        zip(token_counts.tolist(), memberships.tolist()),
        "n_tokens long, membership array<double>",
    )


def test_overlapping_domains_meet_targets_with_clipped_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 400)
    memberships = rng.dirichlet([1.2, 0.5, 0.3], 400)
    targets = token_counts.sum() * np.array([0.3, 0.35, 0.35])
    rates = fit_sampling_rates(
        make_membership_df(spark, token_counts, memberships), targets, max_rate=4
    ).of(memberships)
    assert (rates.min(), rates.max()) == (0, 4)
    np.testing.assert_allclose(rates * token_counts @ memberships, targets, rtol=2e-3)


def test_approximates_infeasible_targets_and_warns_if_not_converged(spark):
    membership_df = make_membership_df(spark, np.array([90, 10]), np.eye(2))
    targets = np.array([45.0, 55.0])
    np.testing.assert_allclose(
        fit_sampling_rates(membership_df, targets, max_rate=3).of(np.eye(2)), [0.5, 3]
    )
    with pytest.warns(RuntimeWarning):
        fit_sampling_rates(membership_df, targets, max_rate=3, max_steps=1)


def test_resampling_matches_domain_and_source_weights_with_edge_case_rows(
    spark, classifier
):
    edge_case_rows = [
        (None, None, None, None),
        (901, "", "law", "web"),
        (902, "lex " * 5 + " " * 10**6, "law", None),
    ] * 2
    config = MixConfig(
        {"law": 1, "code": 1, "absent": 5}, {"web": 1, None: 1}, size=0.8, max_rate=6
    )
    rates_df = with_sampling_rates(
        table(spark, make_corpus_rows() + edge_case_rows, SCHEMA), classifier, config
    )
    rates_pdf = rates_df.toPandas()
    resampled_pdf = resample(rates_df).toPandas()
    assert len(rates_pdf) == 906 and (rates_pdf.domain == rates_pdf.topic).mean() > 0.98
    for column, value in (("topic", "code"), ("source", "web")):
        assert (rates_pdf.rate * rates_pdf.n_tokens)[
            rates_pdf[column] == value
        ].sum() == pytest.approx(0.4 * rates_pdf.n_tokens.sum(), 0.01)
        assert resampled_pdf.n_tokens[
            resampled_pdf[column] == value
        ].sum() == pytest.approx(0.4 * rates_pdf.n_tokens.sum(), 0.1)
    assert (
        len(resampled_pdf) == rates_pdf.n_copies.sum()
        and (abs(rates_pdf.n_copies - rates_pdf.rate) < 1).all()
    )
    assert get_physical_plan(resample(rates_df)).count(") ArrowEvalPython") == 1


@pytest.mark.parametrize("n_hot, broadcasts", [(600, True), (600, False), (0, True)])
def test_high_cardinality_sources_are_weighted_by_sqrt_of_size(
    spark, tmp_path, request, n_hot, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    small_sources = [None, "", *(f"site{i}" for i in range(298))]
    sources = ["hot"] * n_hot + [
        name for i, name in enumerate(small_sources) for _ in range(2 + i % 3 * 2)
    ]
    languages = [("en", SYLLABLES_BY_TOPIC["law"]), ("de", SYLLABLES_BY_TOPIC["code"])]
    rows = [
        (i, " ".join(words(i, 30, languages[i % 2][1])), languages[i % 2][0], name)
        for i, name in enumerate(sources)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, lang string, source string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.select("doc_id").write.parquet(f"{tmp_path}/labels.parquet")

    rates_pdf = with_balanced_rates(spark, docs_df, str(tmp_path)).toPandas()
    token_shares = rates_pdf.rate * rates_pdf.n_tokens / rates_pdf.n_tokens.sum()
    sqrt_sizes = np.sqrt(
        rates_pdf.text.str.len().groupby(rates_pdf.source, dropna=False).sum()
    )
    assert len(rates_pdf) == len(rows)
    np.testing.assert_allclose(
        token_shares.groupby(rates_pdf.source, dropna=False).sum(),
        sqrt_sizes / sqrt_sizes.sum(),
        rtol=5e-3,
    )
    assert token_shares[rates_pdf.lang == "en"].sum() == pytest.approx(2 / 3, abs=1e-3)


def test_conflicting_source_and_domain_weights_are_averaged(spark, classifier):
    rows = [
        (i, " ".join(words(0, 200, SYLLABLES_BY_TOPIC[topic])), topic, topic)
        for i, topic in enumerate(["law", "code"] * 3)
    ]
    rates_df = with_sampling_rates(
        table(spark, rows, SCHEMA),
        classifier,
        MixConfig({"law": 9, "code": 1}, {"law": 1, "code": 1}),
    )
    assert dict(rates_df.select("source", "rate").collect()) == pytest.approx(
        {"law": 1.4, "code": 0.6}, abs=1e-3
    )


def test_handles_empty_input_and_untrained_classifier(spark, classifier):
    docs_df = table(spark, make_corpus_rows()[:9], SCHEMA)
    assert (
        resample(
            with_sampling_rates(docs_df.limit(0), classifier, MixConfig({"law": 1}))
        ).collect()
        == []
    )
    untrained_classifier = DomainClassifier.fit(docs_df, docs_df.limit(0), "topic")
    assert [
        row.n_copies
        for row in with_sampling_rates(
            docs_df, untrained_classifier, MixConfig({"law": 1})
        ).collect()
    ] == [1] * 9


def test_mixing_rates_job_predicts_languages_and_matches_language_weights(
    spark, medium_dir
):
    languages_df = read_table_with_file_schema(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    rates_pdf = mixing_rates(spark, medium_dir).join(languages_df, "doc_id").toPandas()
    assert (rates_pdf.domain == rates_pdf.lang).mean() > 0.95
    token_shares = (rates_pdf.rate * rates_pdf.n_tokens).groupby(
        rates_pdf.lang
    ).sum() / rates_pdf.n_tokens.sum()
    assert token_shares.to_dict() == pytest.approx(LANGUAGE_WEIGHTS, abs=0.01)
