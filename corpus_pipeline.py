"""Build a training corpus: filter toxicity, deduplicate, decontaminate, redact PII and resample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rainfare.llm.dedup.minhash import drop_near_duplicates
from rainfare.llm.filters.decontamination import drop_contaminated
from rainfare.llm.filters.mixing import resample
from rainfare.llm.filters.toxicity import drop_toxic
from rainfare.llm.privacy.examples import generate_synthetic_examples
from rainfare.llm.privacy.redaction import SpanModel, redact
from rainfare.llm.recipes import fit_toxicity, with_balanced_rates
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import read_table_with_file_schema


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and an 80% similarity threshold."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(
        docs, read_table_with_file_schema(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted_df = redact(docs, SpanModel.fit(generate_synthetic_examples(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target language and source weights. ``copy`` indexes upsampled rows."""
    return resample(with_balanced_rates(spark, docs, sf_dir)).drop("posterior")


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage's output is saved under its name and read by the next stage."""
    output = OutputDirectory(spark, output_dir, "corpus_pipeline")
    docs = read_table_with_file_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.save(name, stage(spark, docs, sf_dir))
    return docs
