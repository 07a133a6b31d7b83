"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

1. Compute a signature for each document, and deduplicate documents with identical shingle sets.
2. Split each signature into chunks. By the pigeonhole principle, two signatures within ``max_distance`` have a chunk
   with at most ``chunk_errors`` mismatches (Norouzi et al., 2012). One key is generated for each combination of
   mismatch positions, so such signatures are guaranteed to share a key.
3. Compare signatures that share a key, and link those within the maximum distance.
4. Verify the candidate links against the full shingle sets. Texts are shuffled only once, in this step.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from rainfare.functions.expressions import aliased_columns, quoted
from rainfare.llm.core.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    factorize,
    union_labels,
    mix_hashes,
    lengths_to_offsets,
    pack,
    concat_ranges,
    find_runs,
    iter_row_slices,
    stable_argsort,
    unpack_binary_column,
)
from rainfare.llm.core.components import (
    connected_components,
    connected_components_from_groups,
)
from rainfare.llm.core.groups import hash_bucket, select_id_and_text, salted_join
from rainfare.llm.core.key_exchange import KeyExchange
from rainfare.llm.core.words import Words, iter_text_chunks
from rainfare.sources.folders import checkpointed

# Target number of signatures whose keys a task holds in memory at a time.
BLOCK_SIGNATURES = 8192
# Groups are compared in partitions of about this many short documents. Every _SHINGLES_PER_DOCUMENT shingles in a
# document count as one extra document.
PART_DOCUMENTS = 512
_SHINGLES_PER_DOCUMENT = 2000
_HASH_BATCH_SIZE = 2**15


def compute_shingle_hashes(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A non-blank text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = Words.verbatim(texts)
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded_hashes = np.zeros(
        len(words.starts) + shingle_size * (len(texts) + 1), np.uint64
    )
    padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
    shingles = padded_hashes[:-shingle_size].copy()
    for offset in range(1, shingle_size):
        shingles *= GOLDEN_RATIO_64
        shingles += padded_hashes[offset : offset - shingle_size]
    mix_hashes(shingles)
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_size + 1, 1))
    return [
        distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


@dataclass(frozen=True)
class SignatureIndex:
    """Multi-index for signatures of ``chunks * chunk_size`` MinHash values, each cut to ``bits`` bits (at most 16)."""

    bits: int = 12
    chunks: int = 20
    chunk_size: int = 5
    chunk_errors: int = 1
    seed: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that sets with this Jaccard similarity have signatures beyond ``max_distance``."""
        p_diff = (1 - similarity) * (1 - 2.0**-self.bits)
        n = self.length
        return sum(
            math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k)
            for k in range(self.max_distance + 1, n + 1)
        )

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signatures, one row per shingle set."""
        shingle_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64)
            for shingles in shingle_sets
        ]
        values = np.concatenate(shingle_sets).astype(np.uint32) | 1
        offsets = lengths_to_offsets(list(map(len, shingle_sets)))
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.length, dtype=np.uint32
            )
            | 1
        )
        min_hashes = np.empty((len(shingle_sets), self.length), np.uint32)
        for rows in iter_row_slices(offsets, _HASH_BATCH_SIZE):
            batch, starts = (
                values[offsets[rows.start] : offsets[rows.stop]],
                offsets[rows] - offsets[rows.start],
            )
            min_hashes[rows] = np.transpose(
                [np.minimum.reduceat(batch * factor, starts) for factor in multipliers]
            )
        return (min_hashes >> 1 & (1 << self.bits) - 1).astype(np.uint16)

    def read(self, column: pa.Array) -> np.ndarray:
        return unpack_binary_column(column, np.uint16)[0].reshape(-1, self.length)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's keys: one hash per chunk and combination of ``chunk_errors`` omitted positions."""
        patterns = np.array(
            list(
                combinations(
                    range(self.chunk_size), self.chunk_size - self.chunk_errors
                )
            )
        )
        key_positions = np.concatenate(
            [patterns + start for start in range(0, self.length, self.chunk_size)]
        )
        hashes = np.arange(1, len(key_positions) + 1, dtype=np.uint64)
        for column in key_positions.T:
            hashes = mix_hashes(hashes * GOLDEN_RATIO_64 + signatures[:, column])
        return hashes

    def close(self, signatures: np.ndarray, row: int, labels: np.ndarray) -> np.ndarray:
        """Return the indices of later rows within ``max_distance`` of ``row`` that have a different component label."""
        candidates = row + np.flatnonzero(labels[row:] != labels[row])
        return candidates[
            (signatures[candidates] != signatures[row]).sum(axis=1) <= self.max_distance
        ]


def signature_components(
    signed_df: DataFrame,
    index: SignatureIndex,
    part_documents: int = PART_DOCUMENTS,
    block_rows: int = BLOCK_SIGNATURES,
) -> DataFrame:
    """Return the ``connected_components`` of all ``id`` pairs whose ``signature`` values are within ``max_distance``.

    Keys with the same minimum id are merged into one group, so near-duplicates are compared a few times rather than
    once per shared key.
    """
    exchange = KeyExchange(max(1, math.ceil(signed_df.count() / block_rows)), np.int64)

    def get_sorted_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.sort_by("id")
        keys = exchange.keys(index.keys(index.read(rows["signature"])).ravel())
        order = stable_argsort(keys)
        return (
            keys[order],
            np.repeat(rows["id"].to_numpy(), len(keys) // len(rows))[order],
        )

    def get_local_min_ids(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, ids = get_sorted_keys(rows)
        starts, _ = find_runs(keys)
        return keys[starts], ids[starts]

    def reduce_min_ids(
        _blocks: np.ndarray, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(ids, starts), lengths)

    def assign_groups(rows: pa.Table, responses: pa.Table) -> pa.Table:
        keys, ids = get_sorted_keys(rows)
        starts, lengths = find_runs(keys)
        group_ids = ids[starts]
        has_response, global_min_ids = exchange.look_up(responses, keys[starts])
        group_ids[has_response] = global_min_ids
        pairs = pa.table({"group": np.repeat(group_ids, lengths), "id": ids})
        shared_key_pairs = pairs.filter(
            np.repeat(has_response | (lengths > 1), lengths)
        )
        return shared_key_pairs.group_by(["group", "id"], use_threads=False).aggregate(
            []
        )

    def link_similar_signatures(tile: pa.RecordBatch, labels: np.ndarray) -> np.ndarray:
        signatures = index.read(tile["signature"])
        for row in range(len(tile) - 1):
            if labels.any() and len(neighbours := index.close(signatures, row, labels)):
                labels = union_labels(labels, np.full(len(neighbours), row), neighbours)
        return labels

    signatures_df = signed_df.select("id", "signature")
    blocks = signatures_df.withColumn(
        "block", hash_bucket(exchange.n_blocks, "id").cast("long")
    ).groupBy("block")
    responses = exchange.run(blocks, get_local_min_ids, reduce_min_ids)
    members_df = checkpointed(
        blocks.cogroup(responses).applyInArrow(assign_groups, "group long, id long")
    )
    return connected_components_from_groups(
        members_df.withColumn("weight", lit(1)),
        signatures_df,
        link_similar_signatures,
        part_documents,
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    index: SignatureIndex = SignatureIndex(),
    id_column: str = "doc_id",
    text_column: str = "text",
    part_documents: int = PART_DOCUMENTS,
) -> DataFrame:
    """Group documents into connected components, linking those with shingle Jaccard similarity >= ``min_percent``.

    The result has one row per input row, with its id, ``n_shingles``, ``component_id`` (the smallest id in its
    component) and ``kept`` (whether that id is its own). Pairs below the threshold are never linked directly. With the
    default index, the false negative rate is 4 in a million at exactly 80% similarity, and far lower above that.

    Null or blank texts have no shingles and are never linked. Rows with a null id are never linked either, and have a
    null component. Rows that share an id belong to the same component. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.

    Raises:
        ValueError: If the index would miss more than one in a thousand pairs at the threshold.
    """
    if index.miss_probability(min_percent / 100) > 1e-3:
        raise ValueError(
            f"A similarity of {min_percent}% needs an index with smaller chunks or more chunk errors"
        )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = compute_shingle_hashes(chunk["text"], shingle_words)
            digests = [
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ]
            signatures = pack(
                index.sign(shingle_sets).ravel(),
                index.length * np.arange(len(shingle_sets) + 1),
            )
            columns = [chunk["id"], list(map(len, shingle_sets)), digests, signatures]
            yield pa.record_batch(columns, ["id", "n_shingles", "digest", "signature"])

    def verify_candidates(tile: pa.RecordBatch, labels: np.ndarray) -> np.ndarray:
        shingle_sets = compute_shingle_hashes(tile["text"], shingle_words)
        signatures = index.sign(shingle_sets)
        sizes = np.array(list(map(len, shingle_sets)))
        (codes, shingles), offsets = factorize(
            np.concatenate(shingle_sets)
        ), lengths_to_offsets(sizes)
        last_seen_row = np.full(len(shingles), -1)
        for row in np.flatnonzero(sizes):
            neighbours = index.close(signatures, row, labels)
            if len(neighbours := neighbours[sizes[neighbours] > 0]):
                last_seen_row[codes[offsets[row] : offsets[row + 1]]] = row
                is_shared = (
                    last_seen_row[
                        codes[concat_ranges(offsets[neighbours], sizes[neighbours])]
                    ]
                    == row
                )
                n_shared = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[neighbours])[:-1],
                    dtype=np.int64,
                )
                matches = neighbours[
                    100 * n_shared
                    >= min_percent * (sizes[row] + sizes[neighbours] - n_shared)
                ]
                labels = union_labels(labels, np.full(len(matches), row), matches)
        return labels

    texts_df = select_id_and_text(docs, id_column, text_column)
    signed_df = checkpointed(
        texts_df.mapInArrow(
            compute_signatures,
            "id long, n_shingles long, digest binary, signature binary",
        )
    )
    valid_df = signed_df.filter("n_shingles > 0 AND id IS NOT NULL")
    duplicate_digests_df = (
        valid_df.groupBy("digest")
        .agg(*aliased_columns(original="min(id)", n="count(*)"))
        .filter("n > 1")
    )
    duplicates_df = salted_join(
        valid_df.select("id", "digest"), duplicate_digests_df, "digest", "id"
    ).filter("id != original")
    duplicates_df = checkpointed(duplicates_df.select("id", "digest", "original"))

    clusters_df = signature_components(
        valid_df.join(duplicates_df, ["id", "digest"], "anti"), index, part_documents
    )
    candidates_df = clusters_df.union(
        clusters_df.selectExpr("component AS id", "component").distinct()
    ).toDF("id", "group")
    weights_df = valid_df.groupBy("id").agg(
        *aliased_columns(weight=f"sum(n_shingles + {_SHINGLES_PER_DOCUMENT})")
    )
    members_df = checkpointed(candidates_df.join(weights_df, "id"))
    verified_df = connected_components_from_groups(
        members_df, texts_df, verify_candidates, part_documents * _SHINGLES_PER_DOCUMENT
    )

    duplicate_edges_df = salted_join(
        duplicates_df,
        verified_df.toDF("original", "component"),
        "original",
        "id",
        "left",
    )
    components_df = connected_components(
        verified_df.union(
            duplicate_edges_df.select("id", coalesce("component", "original"))
        )
    )
    return signed_df.join(components_df, "id", "left").selectExpr(
        f"id AS {quoted(id_column)}",
        "n_shingles",
        "coalesce(component, id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicates`` component, preserving all columns.

    If several rows share a retained id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    quoted_id = quoted(id_column)
    quoted_text = quoted(options.get("text_column", "text"))
    duplicate_ids_df = (
        near_duplicates(docs, id_column=id_column, **options)
        .filter("NOT kept")
        .selectExpr(f"{quoted_id} AS id")
    )
    keyed_df = docs.filter(f"{quoted_id} IS NOT NULL").selectExpr(
        f"bigint({quoted_id}) AS id", "struct(*) AS row"
    )
    ranked_df = keyed_df.join(duplicate_ids_df, "id", "anti").selectExpr(
        "row",
        f"row_number() OVER (PARTITION BY id ORDER BY row.{quoted_text}) AS number",
    )
    return (
        ranked_df.filter("number = 1")
        .select("row.*")
        .union(docs.filter(f"{quoted_id} IS NULL"))
    )
