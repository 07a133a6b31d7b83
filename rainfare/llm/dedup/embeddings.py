"""Near-duplicate embedding detection using tiled int8 matrix products with error bounds.

Identical vectors are deduplicated, and the distinct vectors are hash-partitioned into blocks and quantised to one byte
per component. Each pair of blocks forms a tile. If two unit vectors have quantisation errors ``e`` and ``f``, the dot
product of their quantised forms is within ``e + f + e * f`` of their cosine similarity. Only vectors in a candidate
pair, one that may reach the threshold, are then fetched in full precision. A tile emits a link count and one edge per
vector instead of every matching pair.

There are no false negatives, but the number of tiles grows quadratically with the number of distinct vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from rainfare.functions.expressions import aliased_columns, quoted
from rainfare.llm.core.arrays import union_labels, unpack_binary_column
from rainfare.llm.core.components import connected_components
from rainfare.llm.core.groups import hash_bucket, map_groups, salted_join
from rainfare.sources.folders import checkpointed

# Target number of vector components per block, which is also the block's size in bytes after quantisation.
BLOCK_COMPONENTS = 4 * 1024**2

_MATMUL_BATCH_ROWS = 1024
_VERIFY_BATCH_SIZE = 2**20
# Allows for float32 rounding error in the scaled dot products.
_ROUNDING_TOLERANCE = 1e-6
_TILE_KEY_COLUMNS = ["dims", "row", "column"]


class Quantised(NamedTuple):
    """Int8-quantised unit vectors. Vector ``i`` is within distance ``errors[i]`` of ``scales[i] * codes[i]``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None])
        return cls(
            codes.astype(np.int8),
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def part(self, start: int) -> "Quantised":
        """Return the batch at ``start``, with codes cast to the narrowest float type that keeps dot products exact."""
        codes, scales, errors = (
            values[start : start + _MATMUL_BATCH_ROWS] for values in self
        )
        dtype = np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64
        return Quantised(codes.astype(dtype), scales.astype(dtype), errors)


def iter_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs whose cosine may reach ``threshold``. A self-join yields each pair only once."""
    for left_start in range(0, len(left.codes), _MATMUL_BATCH_ROWS):
        a = left.part(left_start)
        for right_start in range(
            left_start if left is right else 0, len(right.codes), _MATMUL_BATCH_ROWS
        ):
            b = right.part(right_start)
            products = a.codes @ b.codes.T
            products *= b.scales
            row_upper_bounds = (
                products.max(axis=1) * a.scales
                + a.errors
                + (1 + a.errors) * b.errors.max()
            )
            if len(
                rows := np.flatnonzero(
                    row_upper_bounds >= threshold - _ROUNDING_TOLERANCE
                )
            ):
                errors = a.errors[rows, None]
                upper_bounds = (
                    products[rows] * a.scales[rows, None]
                    + errors
                    + (1 + errors) * b.errors
                )
                i, j = np.nonzero(upper_bounds >= threshold - _ROUNDING_TOLERANCE)
                i, j = rows[i] + left_start, j + right_start
                yield (i[i < j], j[i < j]) if left is right else (i, j)


def _to_scaled_matrix(column: pa.Array) -> np.ndarray:
    """Return the vectors as matrix rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    vectors = column.flatten().to_numpy().reshape(len(column), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _quantise_block(rows: pa.Table) -> pa.Table:
    quantised = Quantised.of(_to_scaled_matrix(rows["vector"].combine_chunks()))
    arrays = {"slots": rows["slot"].to_numpy(), **quantised._asdict()}
    return pa.table(
        {key: rows[key][:1] for key in ("dims", "block")}
        | {k: [v.tobytes()] for k, v in arrays.items()}
    )


def _find_tile_candidates(tile: pa.RecordBatch, threshold: float) -> list[np.ndarray]:
    """Return the tile key columns and the slot of each vector that is part of a candidate pair in the tile."""
    dims, row, column = (tile[key][0].as_py() for key in _TILE_KEY_COLUMNS)
    slots, offsets = unpack_binary_column(tile["slots"], np.int64)
    fields = [unpack_binary_column(tile["codes"], np.int8)[0].reshape(-1, dims)]
    fields += [
        unpack_binary_column(tile[name], np.float64)[0] for name in ("scales", "errors")
    ]
    blocks = [
        Quantised(*(values[start:end] for values in fields))
        for start, end in zip(offsets, offsets[1:])
    ]
    is_candidate = np.zeros(len(slots), bool)
    if len(blocks) == len({row, column}):
        for i, j in iter_candidate_pairs(blocks[0], blocks[-1], threshold):
            is_candidate[i] = is_candidate[offsets[-2] + j] = True
    return [
        *(np.full(is_candidate.sum(), key) for key in (dims, row, column)),
        slots[is_candidate],
    ]


def _verify_tile_candidates(tile: pa.RecordBatch, threshold: float) -> list[np.ndarray]:
    """Verify a tile's candidate pairs in full precision.

    Return each vector's slot, id, number of linked rows and the smallest id in its component within the tile.
    """
    tile = tile.sort_by("block")
    vectors = _to_scaled_matrix(tile["vector"])
    copy_counts = tile["copies"].to_numpy()
    ids = tile["id"].to_numpy()
    right_start = np.searchsorted(tile["block"].to_numpy(), tile["column"][0].as_py())
    right = Quantised.of(vectors[right_start:])
    left = Quantised.of(vectors[:right_start]) if right_start else right
    norms = np.linalg.norm(vectors, axis=1)
    n_links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    for pairs in iter_candidate_pairs(left, right, threshold):
        n_batches = 1 + len(pairs[0]) * vectors.shape[1] // _VERIFY_BATCH_SIZE
        for i, j in np.array_split(
            np.array([pairs[0], right_start + pairs[1]]), n_batches, axis=1
        ):
            is_match = (
                np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j])
                >= threshold
            )
            i, j = i[is_match], j[is_match]
            np.add.at(n_links, np.append(i, j), copy_counts[np.append(j, i)])
            labels = union_labels(labels, i, j)
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return [tile["slot"].to_numpy(), ids, n_links, min_ids[labels]]


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Group vectors into connected components by cosine similarity.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``, which must not exceed
    1. The result has one row per input row, with its id, ``n_links`` (the number of other rows directly linked to it),
    ``component_id`` (the smallest id in its component) and ``kept`` (whether that id is its own).

    Vectors that are null, empty, all zero, or contain a null or non-finite value are never linked. Rows with a null id
    are never linked either, and have a null component. Vectors of different lengths are never linked to each other.
    Duplicate rows count as separate vectors, and rows that share an id belong to the same component. Other columns are
    ignored, and empty input returns no rows.
    """
    input_df = vectors.selectExpr(
        f"bigint({quoted(id_column)}) AS id",
        f"CAST({quoted(vector_column)} AS array<double>) AS vector",
    )
    is_valid_expr = "id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
    digest_expr = "concat_ws(':', xxhash64(vector), xxhash64(1, vector))"
    input_df = input_df.selectExpr(
        "*", f"if({is_valid_expr}, {digest_expr}, NULL) AS digest"
    )
    distinct_df = checkpointed(
        input_df.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(*aliased_columns(id="min(id)", copies="count(*)", vector="first(vector)"))
        .selectExpr(
            "*", "monotonically_increasing_id() AS slot", "bigint(size(vector)) AS dims"
        )
    )
    n_blocks = math.ceil(
        (distinct_df.selectExpr("sum(dims)").first()[0] or 1) / block_components
    )
    n_blocks = max(
        n_blocks, math.isqrt(4 * vectors.sparkSession.sparkContext.defaultParallelism)
    )
    distinct_df = distinct_df.withColumn(
        "block", hash_bucket(n_blocks, "digest").cast("long")
    )

    blocks_df = distinct_df.groupBy("dims", "block").applyInArrow(
        _quantise_block,
        "dims long, block long, slots binary, codes binary, scales binary, errors binary",
    )
    tiles_df = blocks_df.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) AS other"
    ).withColumns(
        {"row": least("block", "other"), "column": greatest("block", "other")}
    )
    candidates_df = map_groups(
        tiles_df,
        _TILE_KEY_COLUMNS,
        lambda tile: _find_tile_candidates(tile, threshold),
        [*_TILE_KEY_COLUMNS, "slot"],
    )
    full_precision_df = candidates_df.join(
        distinct_df.select("slot", "id", "copies", "block", "vector"), "slot"
    )
    verified_df = checkpointed(
        map_groups(
            full_precision_df,
            _TILE_KEY_COLUMNS,
            lambda tile: _verify_tile_candidates(tile, threshold),
            ["slot", "id", "links", "reaches"],
        )
    )

    totals_df = distinct_df.join(
        verified_df.groupBy("slot").agg(*aliased_columns(links="sum(links)")),
        "slot",
        "left",
    )
    totals_df = totals_df.selectExpr(
        "digest", "id AS original", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    digests_df = checkpointed(input_df.select("id", "digest"))
    link_counts_df = checkpointed(
        salted_join(digests_df, totals_df.filter("n_links > 0"), "digest", "id", "left")
    )
    components_df = connected_components(
        verified_df.select("id", "reaches").union(
            link_counts_df.select("id", "original")
        )
    )
    return link_counts_df.join(components_df, "id", "left").selectExpr(
        f"id AS {quoted(id_column)}",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, id) AS component_id",
        "component IS NULL AS kept",
    )
