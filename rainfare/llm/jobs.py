"""Job entry points that run each corpus operator on the tables in a data directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rainfare.functions.expressions import aliased_columns
from rainfare.llm.dedup.embeddings import group_similar_vectors
from rainfare.llm.dedup.minhash import near_duplicates
from rainfare.llm.dedup.repeats import remove_repeated_substrings
from rainfare.llm.filters.decontamination import find_leaks
from rainfare.llm.filters.toxicity import TOXICITY_THRESHOLD, with_toxicity
from rainfare.llm.formats.main_text import with_main_text
from rainfare.llm.formats.warc import (
    build_record_index,
    get_quarantined_ranges,
    read_archives,
    resolve_revisits,
    write_archives,
)
from rainfare.llm.privacy.candidates import PII_KINDS
from rainfare.llm.privacy.examples import generate_synthetic_examples
from rainfare.llm.privacy.redaction import SpanModel, with_pii_spans
from rainfare.llm.recipes import HOLDOUT_CONDITION, fit_toxicity, with_balanced_rates
from rainfare.sources.folders import OutputDirectory
from rainfare.sources.tables import read_table_with_file_schema


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their four-word shingles, and flag the one to keep in each group."""
    return near_duplicates(
        read_table_with_file_schema(spark, data_dir, "documents"),
        shingle_words=4,
        min_percent=80,
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted_df = with_main_text(read_table_with_file_schema(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with per-kind counts and a digest of the spans flagged as ``certain``."""

    def serialize_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = with_pii_spans(
        read_table_with_file_schema(spark, data_dir, "documents"),
        SpanModel.fit(generate_synthetic_examples(spark)),
    )
    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.certain AND span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({serialize_spans_sql('filter(spans, span -> span.certain)')}, 256) AS base_sha256",
        f"{serialize_spans_sql('spans')} AS spans",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the matching item ids and the maximum overlap."""
    docs_df = read_table_with_file_schema(spark, data_dir, "documents")
    leaks_df = find_leaks(
        docs_df, read_table_with_file_schema(spark, data_dir, "benchmark")
    )
    contaminated_df = leaks_df.groupBy(*aliased_columns(leaky_id="doc_id")).agg(
        *aliased_columns(
            item_ids="sort_array(collect_list(item_id))", overlap="max(overlap)"
        )
    )
    return (
        docs_df.select("doc_id")
        .join(contaminated_df, expr("doc_id <=> leaky_id"), "left")
        .selectExpr(
            "doc_id",
            "overlap IS NOT NULL AS contaminated",
            "coalesce(overlap, 0D) AS overlap",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to a new directory under ``archives``, read them back and resolve revisits.

    Also saves an ``index`` table of record locations and a ``quarantine`` table of unreadable byte ranges.
    """
    output = OutputDirectory(spark, output_dir, "archive_round_trip")
    archive_dir = output.claim(f"archives/{uuid.uuid4().hex}")
    write_archives(read_table_with_file_schema(spark, data_dir, "pages"), archive_dir)
    index_df = output.save(
        "index", build_record_index(read_archives(spark, archive_dir))
    )
    output.save("quarantine", get_quarantined_ranges(index_df))
    return resolve_revisits(index_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored_df = with_toxicity(
        read_table_with_file_schema(spark, data_dir, "documents"),
        fit_toxicity(spark, data_dir),
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate and copy count to match the target language and source weights."""
    rates_df = with_balanced_rates(
        spark, read_table_with_file_schema(spark, data_dir, "documents"), data_dir
    )
    return rates_df.select(
        "doc_id", "source", "domain", "n_tokens", "posterior", "rate", "n_copies"
    )


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings at a cosine similarity threshold of 0.95, count their edges, and flag one to keep per group."""
    return group_similar_vectors(
        read_table_with_file_schema(spark, data_dir, "embeddings"), threshold=0.95
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize the removed and remaining text."""
    return remove_repeated_substrings(
        read_table_with_file_schema(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
