"""Training label selection and target data mix, shared by the corpus jobs and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainfare.functions.expressions import aliased_columns
from rainfare.llm.filters.mixing import DomainClassifier, MixConfig, with_sampling_rates
from rainfare.llm.filters.toxicity import ToxicityModel
from rainfare.sources.tables import read_table_with_file_schema

# Holds out a third of the documents. Their toxicity labels are never used for training.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 = 1"

LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table_with_file_schema(spark, data_dir, "labels").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    return ToxicityModel.fit(
        read_table_with_file_schema(spark, data_dir, "documents"), labels
    )


def with_balanced_rates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Add sampling rates that target ``LANGUAGE_WEIGHTS``, weighting each source by the square root of its byte size.

    Languages are predicted from the text by a classifier that uses ``lang`` as ground truth only for the documents in
    the ``labels`` table.
    """
    corpus = read_table_with_file_schema(spark, data_dir, "documents")
    labelled_docs = corpus.select("doc_id", "lang").join(
        read_table_with_file_schema(spark, data_dir, "labels"), "doc_id", "semi"
    )
    classifier = DomainClassifier.fit(
        corpus, labelled_docs.filter(col("lang").isin(*LANGUAGE_WEIGHTS)), "lang"
    )

    source_weights = docs.groupBy("source").agg(
        *aliased_columns(weight="sqrt(coalesce(sum(octet_length(text)), 0))")
    )
    return with_sampling_rates(
        docs, classifier, MixConfig(LANGUAGE_WEIGHTS, source_weights)
    )
