"""Benchmark decontamination: detect verbatim or paraphrased benchmark items in a corpus.

Every passage of every document is compared with the items in a latent space. The comparison runs within each
partition, so no text is shuffled. Each candidate is then verified using the word-level longest common subsequence (LCS)
and the presence of the item's answer nearby. Shared n-grams also count as overlap, which catches phrases reordered by a
paraphrase, and a long verbatim excerpt is a leak on its own. Such an excerpt can have low latent similarity to its
item, so every word n-gram is also looked up in a hash index.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from rainfare.functions.expressions import aliased_columns, quoted
from rainfare.llm.core.arrays import GOLDEN_RATIO_64, lengths_to_offsets, find_runs
from rainfare.llm.core.groups import hash_bucket, select_id_and_text
from rainfare.llm.core.words import Words, map_texts, iter_text_chunks
from rainfare.llm.filters.latent import (
    PASSAGE_WORDS,
    LatentIndex,
    Passages,
    TermWeights,
)
from rainfare.sources.folders import checkpointed

# Longer items are split into overlapping chunks. A match on any chunk counts as a leak.
QUERY_WORDS = 64

_PASSAGE_BATCH_SIZE = 8192
_LEAK_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and search settings for deciding whether a document contains a benchmark item.

    Attributes:
        min_cosine: Minimum latent cosine similarity for a passage to be a candidate.
        min_overlap: Minimum fraction of the item's words that must match within a window of twice its length, either
            in order or as phrases in any order.
        min_overlap_with_answer: Overlap threshold used when the item's answer also appears nearby.
        phrase_words: Length of the n-grams used to match phrases in any order.
        excerpt_words: Length of a verbatim match that counts as a leak regardless of overlap and cosine similarity.
        answer_words: Number of trailing words used as the answer for an item that has none.
        min_words: Minimum item length. Shorter items match by chance, so they are skipped and counted in a warning.
        rank: Number of dimensions in the latent space.
        panel_queries: Approximate number of queries per panel, a group that shares one latent space.
        panels_at_once: Number of panels a task keeps in memory, at about 15 MB each. Each such batch of panels scans
            the corpus twice.
    """

    min_cosine: float = 0.25
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.45
    phrase_words: int = 3
    excerpt_words: int = 13
    answer_words: int = 4
    min_words: int = 6
    rank: int = 128
    panel_queries: int = 512
    panels_at_once: int = 8


class _Query(NamedTuple):
    """The word hashes of a benchmark item (or one chunk of it) and of its answer."""

    item_id: int | None
    words: np.ndarray
    answer: np.ndarray

    @classmethod
    def of(cls, row: Row) -> "_Query":
        return cls(
            row.item_id,
            np.frombuffer(row.words, np.uint64),
            np.frombuffer(row.answer, np.uint64),
        )


def lcs_length(first: list[int], second: list[int]) -> int:
    """Return the length of the longest common subsequence, using the bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    dp_row = full_mask = (1 << len(first)) - 1
    for word_mask in filter(None, map(position_masks.get, second)):
        matches = dp_row & word_mask
        dp_row = (dp_row + matches | dp_row - matches) & full_mask
    return len(first) - dp_row.bit_count()


def count_shared_ngram_words(first: list[int], second: list[int], length: int) -> int:
    """Count the words of ``first`` covered by an n-gram of ``length`` words that also occurs anywhere in ``second``."""

    def iter_ngrams(words: list[int]) -> Iterator[tuple[int, ...]]:
        return zip(*(words[shift:] for shift in range(length)))

    if not (shared_ngrams := set(iter_ngrams(first)).intersection(iter_ngrams(second))):
        return 0
    starts = (
        start
        for start, ngram in enumerate(iter_ngrams(first))
        if ngram in shared_ngrams
    )
    return len(
        {position for start in starts for position in range(start, start + length)}
    )


def _verify_leak(
    query: _Query, words: np.ndarray, starts: np.ndarray, rules: LeakRules
) -> tuple[float, bool] | None:
    """Return ``(overlap, has_answer)`` for the best leak near the passages at ``starts``, or None if there is none."""
    query_length, best_match = len(query.words), None
    step = max(1, query_length // 2)
    query_words = query.words.tolist()
    window_ranges = (
        range(max(0, start - query_length) // step, (start + PASSAGE_WORDS) // step + 1)
        for start in starts.tolist()
    )
    for window_index in sorted(set().union(*window_ranges)):
        window = words[
            window_index * step : window_index * step + 2 * query_length
        ].tolist()
        n_lcs_words = lcs_length(query_words, window)
        overlap = (
            max(
                n_lcs_words,
                count_shared_ngram_words(query_words, window, rules.phrase_words),
            )
            / query_length
        )
        has_excerpt = (
            n_lcs_words >= rules.excerpt_words
            and count_shared_ngram_words(query_words, window, rules.excerpt_words) > 0
        )
        if has_excerpt or overlap >= rules.min_overlap_with_answer:
            context = words[
                max(0, window_index * step - query_length) : window_index * step
                + 2 * query_length
                + len(query.answer)
            ]
            has_answer = query.answer.tobytes() in context.tobytes()
            if has_excerpt or has_answer or overlap >= rules.min_overlap:
                best_match = max(best_match or (0.0, False), (overlap, has_answer))
        if best_match == (1.0, True):
            break
    return best_match


def _ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every n-gram of ``length`` words."""
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for shift in range(length):
        hashes *= GOLDEN_RATIO_64
        hashes += words[shift : shift + len(hashes)]
    return hashes


class _ExcerptIndex:
    """A hash index of the ``length``-word n-grams in a panel's queries. A shorter query is indexed as one n-gram."""

    def __init__(self, queries: list[_Query], length: int) -> None:
        self._lengths = {min(length, len(query.words)) for query in queries}
        query_hashes = [
            _ngram_hashes(query.words, min(length, len(query.words)))
            for query in queries
        ]
        hashes = np.concatenate(query_hashes)
        columns = np.repeat(np.arange(len(query_hashes)), list(map(len, query_hashes)))
        self._hashes = np.sort(hashes)
        self._columns = columns[np.argsort(hashes)]

    def held(
        self, passages: Passages, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(passage index, query indices)`` for each indexed n-gram that starts within ``passages``.

        A match is attributed to the last passage that contains its first word.
        """
        start = passages.starts[0]
        end = passages.starts[-1] + PASSAGE_WORDS
        for length in self._lengths:
            hashes = _ngram_hashes(words[start : end + length - 1], length)
            positions = np.flatnonzero(
                pc.is_in(hashes, pa.array(self._hashes)).to_numpy(zero_copy_only=False)
            )
            rows = np.searchsorted(passages.starts, start + positions, "right") - 1
            within_doc = (
                start + positions + length <= offsets[passages.owners[rows] + 1]
            )
            bounds = (
                np.searchsorted(self._hashes, hashes[positions[within_doc]], side)
                for side in ("left", "right")
            )
            for row, low, high in zip(rows[within_doc], *bounds):
                yield row, self._columns[low:high]


@dataclass(frozen=True)
class _LeakSearcher:
    """Searches for several query panels, each with its own latent index, in a single scan of the corpus."""

    panels: list[list[_Query]]
    indexes: list[LatentIndex]
    rules: LeakRules

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield ``(doc_index, item_id, cosine, overlap, has_answer)`` for each leak in ``texts``."""
        words = Words.segmented(texts)
        hashes = words.hashes()
        passages = Passages.of(hashes, words.offsets, stride=PASSAGE_WORDS // 2)
        for batch_start in range(0, len(passages.starts), _PASSAGE_BATCH_SIZE):
            batch = Passages(
                *(
                    values[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
                    for values in vars(passages).values()
                )
            )
            for query, doc_index, starts, cosine in self._candidates(
                batch, hashes, words.offsets
            ):
                doc_start, doc_end = words.offsets[doc_index : doc_index + 2]
                if leak := _verify_leak(
                    query, hashes[doc_start:doc_end], starts - doc_start, self.rules
                ):
                    yield doc_index, query.item_id, cosine, *leak

    @cached_property
    def _excerpts(self) -> list[_ExcerptIndex]:
        return [
            _ExcerptIndex(queries, self.rules.excerpt_words) for queries in self.panels
        ]

    def _candidates(
        self, passages: Passages, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[_Query, int, np.ndarray, float]]:
        """Yield ``(query, doc_index, passage_starts, max_cosine)`` for each candidate query-document pair.

        A pair is a candidate if one of the document's passages reaches ``min_cosine`` or matches a verbatim excerpt.
        """
        for queries, latent_index, excerpt_index in zip(
            self.panels, self.indexes, self._excerpts
        ):
            cosines = latent_index.cosines(passages)
            is_candidate = cosines >= self.rules.min_cosine
            for row, query_indices in excerpt_index.held(passages, words, offsets):
                is_candidate[row, query_indices] = True
            candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
            columns, rows = np.nonzero(is_candidate[candidate_rows].T)
            rows = candidate_rows[rows]
            for start, count in zip(
                *find_runs(columns * len(offsets) + passages.owners[rows])
            ):
                matched_rows = rows[start : start + count]
                column = columns[start]
                max_cosine = float(cosines[matched_rows, column].max())
                yield queries[column], passages.owners[
                    matched_rows[0]
                ], passages.starts[matched_rows], max_cosine

    def report(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield _to_record_batch(
                [
                    (chunk["id"][doc_index].as_py(), *leak)
                    for doc_index, *leak in self.leaks(chunk["text"])
                ],
                _LEAK_SCHEMA,
            )

    def are_clean(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            np.isin(
                np.arange(len(texts)),
                [doc_index for doc_index, *_ in self.leaks(texts)],
                invert=True,
            )
        )


@dataclass(frozen=True)
class _Benchmark:
    """The distinct queries of a benchmark, hash-partitioned into panels.

    Only the panels for one searcher are collected to the driver at a time.
    """

    queries: DataFrame
    n_panels: int
    rules: LeakRules

    @classmethod
    def of(
        cls, items: DataFrame, rules: LeakRules, answer_column: str | None
    ) -> "_Benchmark":
        answer_expr = quoted(answer_column) if answer_column else "NULL"
        items = items.selectExpr(
            "bigint(item_id) AS item_id",
            "string(text) AS text",
            f"string({answer_expr}) AS answer",
        )
        queries = checkpointed(_queries(items, rules))
        agg_exprs = (
            "count_if(NOT too_short)",
            "count_if(too_short)",
            "min(if(too_short, item_id, NULL))",
        )
        n_queries, n_short, example_id = queries.selectExpr(*agg_exprs).first()
        if n_short:
            message = f"{n_short} benchmark item(s) under min_words={rules.min_words} are not searched for"
            warnings.warn(
                f"{message}, such as item {example_id}", RuntimeWarning, stacklevel=3
            )
        return cls(
            queries.where("NOT too_short"),
            math.ceil(n_queries / rules.panel_queries),
            rules,
        )

    def searches(self, texts: DataFrame) -> Iterator[_LeakSearcher]:
        """Yield a searcher for each batch of ``panels_at_once`` panels, with latent indexes fitted to ``texts``."""
        texts = texts.select("text")
        batch_size = self.rules.panels_at_once
        weights = TermWeights.count(texts)
        for first_panel in range(0, self.n_panels, batch_size):
            bucketed_queries = self.queries.withColumn(
                "panel", hash_bucket(self.n_panels, "item_id", "words")
            )
            rows = bucketed_queries.where(
                col("panel").between(first_panel, first_panel + batch_size - 1)
            ).collect()
            by_panel = groupby(
                sorted(rows, key=lambda row: (row.panel, row.words)),
                lambda row: row.panel,
            )
            if panels := [list(map(_Query.of, panel)) for _, panel in by_panel]:
                panel_words = [[query.words for query in panel] for panel in panels]
                yield _LeakSearcher(
                    panels,
                    LatentIndex.fit(texts, weights, panel_words, self.rules.rank),
                    self.rules,
                )

    def leaks(self, texts: DataFrame) -> DataFrame:
        """Return the union of the leaks that all searchers find in ``texts`` (``id``, ``text``)."""
        schema = from_arrow_schema(_LEAK_SCHEMA)
        leak_dfs = (
            checkpointed(texts.mapInArrow(searcher.report, schema))
            for searcher in self.searches(texts)
        )
        return reduce(
            DataFrame.union,
            leak_dfs,
            texts.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table()),
        )


def _split_overlapping(words: np.ndarray, excerpt_words: int) -> list[np.ndarray]:
    """Split an item into near-equal chunks, plus one spanning each boundary, so every excerpt fits in some chunk."""
    chunks = np.array_split(words, math.ceil(len(words) / QUERY_WORDS))
    radius = max(excerpt_words - 1, len(chunks[0]) // 2)
    return chunks + [
        words[max(0, boundary - radius) : boundary + radius]
        for boundary in lengths_to_offsets(list(map(len, chunks)))[1:-1]
    ]


def _queries(items: DataFrame, rules: LeakRules) -> DataFrame:
    schema = pa.schema(
        {
            "item_id": pa.int64(),
            "words": pa.binary(),
            "answer": pa.binary(),
            "too_short": pa.bool_(),
        }
    )

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_chunks(batches):
            tokenized = [Words.segmented(batch[name]) for name in ("text", "answer")]
            texts, answers = (
                np.split(words.hashes(), words.offsets[1:-1]) for words in tokenized
            )
            too_short = (tokenized[0].counts < rules.min_words).tolist()
            rows = [
                (
                    item_id,
                    chunk.tobytes(),
                    (answer if len(answer) else chunk[-rules.answer_words :]).tobytes(),
                    is_short,
                )
                for item_id, words, answer, is_short in zip(
                    batch["item_id"].to_pylist(), texts, answers, too_short
                )
                if len(words)
                for chunk in (
                    [words]
                    if is_short
                    else _split_overlapping(words, rules.excerpt_words)
                )
            ]
            yield _to_record_batch(rows, schema)

    return items.mapInArrow(build_queries, from_arrow_schema(schema)).distinct()


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) that each document contains.

    Returns one row per document id and ``item_id``, with the latent ``cosine`` similarity, the ``overlap`` (the
    fraction of the item's words that matched) and ``has_answer``. Matching ignores case and punctuation. Null and empty
    texts are skipped in both inputs, and texts are never truncated. Duplicate rows and rows that share an id are
    reported once. Other columns are ignored, and the result is empty if either input is empty. Items shorter than
    ``rules.min_words`` are skipped with a warning; in scripts without spaces, ideographs and syllables count as words.
    """
    leaks = _Benchmark.of(benchmark, rules, answer_column).leaks(
        select_id_and_text(docs, id_column, text_column)
    )
    aggregations = aliased_columns(
        cosine="max(cosine)", overlap="max(overlap)", has_answer="any(has_answer)"
    )
    return leaks.groupBy(col("id").alias(id_column), "item_id").agg(*aggregations)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """Drop the rows whose text contains a leak, as defined by ``find_leaks``, and return the rest unchanged.

    Each row is checked on its own text, even if its id is null or shared. If the whole benchmark fits in one task, rows
    are filtered without a shuffle. Otherwise they are anti-joined with the leaks.
    """
    items = _Benchmark.of(benchmark, rules, answer_column)
    texts = select_id_and_text(docs, id_column, text_column)
    if items.n_panels <= rules.panels_at_once:
        predicates = (
            map_texts(searcher.are_clean, text_column, "boolean")
            for searcher in items.searches(texts)
        )
        return reduce(DataFrame.where, predicates, docs)
    join_key = f"xxhash64({quoted(id_column)}, {quoted(text_column)})"
    keyed_docs = docs.selectExpr(
        f"{join_key} AS id",
        f"string({quoted(text_column)}) AS text",
        "struct(*) AS row",
    )
    return keyed_docs.join(
        items.leaks(keyed_docs.select("id", "text")), "id", "anti"
    ).select("row.*")
