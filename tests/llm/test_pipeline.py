import re

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import replace_random_words, generate_text
from tests.llm.test_privacy import find_validated_pii_spans


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path):
    docs, benchmark, labels = (
        pq.read_table(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "benchmark", "labels")
    )
    # These texts, including the insults and the email address, are synthetic test data.
    base_text = generate_text(1, 300)
    benchmark_text = benchmark["text"][0].as_py()
    injected = {
        -1: "Stupid idiot. Worthless moron.",
        -3: base_text,
        -2: replace_random_words(base_text, 1, 2),
        -4: f"Quiz: {benchmark_text}",
    }
    injected |= {-5: "Mail ann@example.com now", -6: None, -7: ""}
    rows = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()],
        docs.schema,
    )
    docs = pa.concat_tables([docs, rows, rows])
    docs = docs.append_column("score", docs["doc_id"]).append_column(
        "row", docs["lang"]
    )
    for name, arrow_table in (
        ("documents", docs),
        ("benchmark", benchmark),
        ("labels", labels),
    ):
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").toPandas()
    stages = [
        pq.read_table(tmp_path / "out" / name).to_pandas()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(stage.columns) == docs.column_names for stage in stages)
    ids = [set(docs["doc_id"].to_pylist()), *(set(stage.doc_id) for stage in stages)]
    assert [
        (before - after) & set(injected) for before, after in zip(ids, ids[1:])
    ] == [{-1}, {-2}, {-4}, set()]
    assert all(
        after <= before and len(after) > 0.8 * len(before)
        for before, after in zip(ids, ids[1:])
    )

    redacted = stages[-1].set_index("doc_id", verify_integrity=True)
    assert (redacted.text[-5], redacted.n_chars[-5]) == ("Mail [EMAIL] now", 16)
    assert not any(
        find_validated_pii_spans(text) or re.search("@|555-", text)
        for text in redacted.text.dropna()
    )
    assert (
        set(result.doc_id) < ids[-1] and not result.duplicated(["doc_id", "copy"]).any()
    )
    assert (
        0.33 < result.n_tokens[result.lang == "en"].sum() / result.n_tokens.sum() < 0.47
    )


def test_handles_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
