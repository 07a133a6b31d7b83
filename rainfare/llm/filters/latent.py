"""Passage retrieval by latent semantic indexing: TF-IDF vectors, randomised SVD and cosine similarity to queries."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rainfare.llm.core.arrays import (
    distinct,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    segment_sum_rows,
)
from rainfare.llm.core.groups import sum_over_partitions
from rainfare.llm.core.words import Words, iter_text_chunks

PASSAGE_WORDS = 32
# Number of feature hashing buckets, so no table grows with the vocabulary. One extra term id pads short passages.
N_TERMS = 2**20

_OVERSAMPLING = 8


def terms_of(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & np.uint64(N_TERMS - 1)).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """Passage ``i`` belongs to text ``owners[i]``, starts at word ``starts[i]`` and has distinct terms ``terms[i]``."""

    owners: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, offsets: np.ndarray, stride: int = PASSAGE_WORDS
    ) -> "Passages":
        """Split texts, given as word hashes and per-text offsets, into passages that start every ``stride`` words."""
        word_counts = np.diff(offsets)
        passage_counts = np.minimum(
            word_counts,
            1 + (np.maximum(word_counts - PASSAGE_WORDS, 0) + stride - 1) // stride,
        )
        doc_indices = np.repeat(np.arange(len(word_counts)), passage_counts)
        starts = offsets[doc_indices] + stride * concat_ranges(
            np.zeros(len(word_counts), np.int64), passage_counts
        )
        padded = np.append(terms_of(hashes), np.full(PASSAGE_WORDS, N_TERMS, np.int32))
        terms = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[starts]
        terms[
            np.arange(PASSAGE_WORDS) >= (offsets[doc_indices + 1] - starts)[:, None]
        ] = N_TERMS
        terms.sort(axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = N_TERMS
        return cls(doc_indices, starts, terms)


def _iter_corpus_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Passages]:
    for chunk in iter_text_chunks(batches):
        words = Words.segmented(chunk["text"])
        yield Passages.of(words.hashes(), words.offsets)


@dataclass(frozen=True)
class TermWeights:
    """IDF weights for every term in a corpus, treating each passage as a document. A term counts once per passage."""

    idf: np.ndarray
    n_passages: float

    @classmethod
    def count(cls, texts: DataFrame) -> "TermWeights":
        def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros(N_TERMS + 2, np.int64)
            for passages in _iter_corpus_passages(batches):
                np.add.at(counts, passages.terms.ravel(), 1)
                counts[-1] += len(passages.terms)
            return counts

        counts = sum_over_partitions(texts, count_terms, (N_TERMS + 2,))
        idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:N_TERMS]))
        return cls(np.append(idf, 0).astype(np.float32), counts[-1])

    def norms(self, passages: Passages) -> np.ndarray:
        weights = self.idf.take(passages.terms)
        return np.sqrt(np.einsum("ij,ij->i", weights, weights))


class LatentIndex:
    """A truncated SVD of the TF-IDF matrix of all passages and one panel (group) of queries.

    The matrix only has columns for terms in the queries, since other terms add nothing to a dot product with a query.
    The queries get the same total weight as the corpus; otherwise the much larger corpus would dominate the singular
    vectors and leave none that distinguish the queries.
    """

    def __init__(
        self, weights: TermWeights, queries: Sequence[np.ndarray], rank: int
    ) -> None:
        terms = distinct(terms_of(np.concatenate(queries)))
        self._weights = weights
        self._idf = weights.idf[terms, None]
        self._words = queries
        self._rank = rank
        self._columns = np.full(N_TERMS + 1, -1, np.min_scalar_type(-len(terms)))
        self._columns[terms] = np.arange(len(terms))
        self.basis = self._queries = np.zeros((0, 0), np.float32)

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        weights: TermWeights,
        panels: Sequence[Sequence[np.ndarray]],
        rank: int,
        passes: int = 1,
    ) -> list["LatentIndex"]:
        """Fit one index per query panel. All indexes share the same ``passes`` scans of ``texts``.

        Each pass multiplies a random sketch by the Gram matrix (Halko et al., 2011). The singular vectors are computed
        from the last product with the Nyström method, which avoids an extra pass.
        """
        indexes = [cls(weights, queries, rank) for queries in panels]
        products = [index._random_start() for index in indexes]
        for _ in range(passes):
            sketches = [
                np.linalg.qr(product)[0].astype(np.float32) for product in products
            ]
            products = cls._gram_times(texts, indexes, sketches)
        for index, sketch, product in zip(indexes, sketches, products):
            index._decompose(sketch, product)
        return indexes

    def cosines(self, passages: Passages) -> np.ndarray:
        """Return the latent cosine similarity between every passage and every query.

        Scores are rescaled to compensate for the query norm lost in projection, so a passage identical to a query
        scores 1 at any rank.
        """
        columns, counts = self._entries(passages)
        embeddings = (
            segment_sum_rows(self._idf * self.basis, columns, counts)
            / self._weights.norms(passages)[:, None]
        )
        return embeddings @ self._queries.T

    def _entries(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices of the passages' nonzero entries in row order, and the count for each passage."""
        columns = self._columns.take(passages.terms)
        return columns[columns >= 0], np.count_nonzero(columns >= 0, axis=1)

    def _query_vectors(self) -> np.ndarray:
        vectors = np.zeros((len(self._words), len(self._idf)), np.float32)
        for vector, terms in zip(vectors, map(terms_of, self._words)):
            vector[self._columns[terms]] = self._weights.idf[terms]
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def _random_start(self) -> np.ndarray:
        shape = (len(self._words), self._rank + _OVERSAMPLING)
        return self._query_vectors().T @ np.random.default_rng(1).standard_normal(
            shape, np.float32
        )

    @staticmethod
    def _gram_times(
        texts: DataFrame, indexes: list["LatentIndex"], sketches: list[np.ndarray]
    ) -> list[np.ndarray]:
        """Multiply each index's Gram matrix by its sketch in a single scan of ``texts``."""
        offsets = lengths_to_offsets([sketch.size for sketch in sketches])

        def compute_partition_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            totals = np.zeros(offsets[-1])
            for passages in _iter_corpus_passages(batches):
                for index, sketch, total in zip(
                    indexes, sketches, np.split(totals, offsets[1:-1])
                ):
                    total += index._passages_gram_times(passages, sketch).ravel()
            return totals

        totals = np.split(
            sum_over_partitions(texts, compute_partition_products, (offsets[-1],)),
            offsets[1:-1],
        )
        return [
            total.reshape(sketch.shape) / max(index._weights.n_passages, 1)
            + index._queries_gram_times(sketch)
            for index, sketch, total in zip(indexes, sketches, totals)
        ]

    def _passages_gram_times(
        self, passages: Passages, sketch: np.ndarray
    ) -> np.ndarray:
        columns, counts = self._entries(passages)
        projected = (
            segment_sum_rows(self._idf * sketch, columns, counts)
            / self._weights.norms(passages)[:, None] ** 2
        )
        rows_by_column = np.repeat(np.arange(len(counts)), counts)[
            stable_argsort(columns)
        ]
        return self._idf * segment_sum_rows(
            projected, rows_by_column, np.bincount(columns, minlength=len(sketch))
        )

    def _queries_gram_times(self, sketch: np.ndarray) -> np.ndarray:
        vectors = self._query_vectors()
        return vectors.T @ (vectors @ sketch) / len(vectors)

    def _decompose(self, sketch: np.ndarray, product: np.ndarray) -> None:
        eigenvalues, eigenvectors = np.linalg.eigh(sketch.T @ product)
        above_tolerance = eigenvalues > 1e-6 * eigenvalues[-1]
        factor = product @ (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        )
        self.basis = np.linalg.svd(factor, full_matrices=False)[0][
            :, : self._rank
        ].astype(np.float32)
        embeddings = self._query_vectors() @ self.basis
        self._queries = embeddings / np.maximum(
            np.sum(embeddings**2, axis=1, keepdims=True), 1e-12
        )
