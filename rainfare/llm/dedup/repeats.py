"""Exact cross-document substring deduplication using sharded suffix arrays.

A *window* is a ``min_bytes``-long substring of a document. Its *anchor* is its minimizer: the smallest hash among its
k-grams. Equal windows have equal anchors, so partitioning by anchor sends them to the same shard, and a window whose
anchor appears in no other document cannot be a duplicate. Anchors shared by the same document blocks get the same
*route* (partition key), so a copied passage is shuffled as one segment. Each shard sorts the suffixes of its distinct
segments; suffixes with a common prefix of at least ``min_bytes`` are duplicates.

Very frequent anchors are salted across several shards to limit skew. Their windows that remain unmatched in each shard
go through a second pass, partitioned by the hash of the whole window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rainfare.llm.core.arrays import (
    GOLDEN_RATIO_64,
    mix_hashes,
    lengths_to_offsets,
    pack,
    concat_ranges,
    find_runs,
    iter_row_slices,
    stable_argsort,
    unpack_binary_column,
)
from rainfare.llm.core.groups import hash_bucket, select_id_and_text
from rainfare.llm.core.key_exchange import KeyExchange
from rainfare.llm.core.words import sliding_uint64_windows
from rainfare.llm.dedup.induced_sort import MAX_LCP, iter_sorted_suffixes
from rainfare.llm.dedup.spill import SpillQueue, Tape

# Target size of a block, the amount of text a task computes anchors for at a time.
BLOCK_BYTES = 6 * 1024**2
# Memory budget for each queue and array used by the suffix sort.
SORT_MEMORY_BYTES = 16 * 1024**2
# Target occurrences of one anchor per shard. More frequent anchors are salted across additional shards.
OCCURRENCES_PER_SHARD = 1024

_SEGMENT_WINDOWS = 2048
_HASH_BATCH_SIZE = 16 * _SEGMENT_WINDOWS
_PROFILED_BLOCKS = 4
_NO_ROUTE = -1
# Symbol encoding of a shard's text: 0 is the end sentinel, 1 terminates a segment, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE = 1, 2

# A segment is a run of consecutive windows in one document, starting at ``offset`` in its block. An odd route marks a
# salted anchor. ``data`` is null once the segment's windows are known to be duplicates.
_SEGMENT_SCHEMA = (
    "route long, block long, offset long, windows long, id long, data binary"
)
_SEGMENT_COLUMNS = ["route", "block", "offset", "windows", "id", "data"]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    memory_bytes: int = SORT_MEMORY_BYTES,
    occurrences_per_shard: int = OCCURRENCES_PER_SHARD,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Returns one row per input row with its id, ``n_bytes``, the maximal removed ranges as ``spans`` of UTF-8 byte
    offsets (end exclusive), and the remaining bytes as ``kept``. Removal may split a multi-byte character. The result
    is exact.

    Null text is treated as empty. Repeats within a document, or between rows that share an id, are not removed. Rows
    with a null id pass through unchanged and do not affect other rows. Texts are never truncated, other columns are
    ignored, and an empty input produces an empty result.
    """
    if not 1 <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be between 1 and {MAX_LCP}")
    binary_docs = select_id_and_text(docs, id_column, text_column).selectExpr(
        "id", "coalesce(binary(text), X'') AS data"
    )
    docs_with_id = binary_docs.filter("id IS NOT NULL")
    total_bytes = (
        docs_with_id.selectExpr("sum(octet_length(data) + 16L)").first()[0] or 1
    )
    exchange = KeyExchange(math.ceil(total_bytes / block_bytes), np.uint32)
    blocks = docs_with_id.withColumn(
        "block", hash_bucket(exchange.n_blocks, "id").cast("long")
    ).groupBy("block")

    def count_anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(exchange.keys(_Block.of(table).anchors(min_bytes)[0]))
        starts, counts = find_runs(keys)
        return keys[starts], counts

    def extract_block_segments(table: pa.Table, route_table: pa.Table) -> pa.Table:
        return _extract_segments(_Block.of(table), route_table, exchange, min_bytes)

    def remove_block_repeats(table: pa.Table, repeats: pa.Table) -> pa.Table:
        return _remove_repeated_spans(_Block.of(table), repeats, min_bytes)

    routes = exchange.run(
        blocks, count_anchors, partial(_assign_routes, per_shard=occurrences_per_shard)
    )
    segments = blocks.cogroup(routes).applyInArrow(
        extract_block_segments, _SEGMENT_SCHEMA
    )
    find_repeats = partial(
        _find_shard_repeats, min_bytes=min_bytes, memory_bytes=memory_bytes
    )
    first_pass = _deduplicate_segments(
        segments.repartition(exchange.n_blocks, "route")
    ).mapInArrow(find_repeats, _SEGMENT_SCHEMA)
    rerouted = first_pass.withColumn(
        "route", expr("if(data IS NULL, xxhash64(block, offset), xxhash64(data)) & -2")
    )
    shards = rerouted.repartition(exchange.n_blocks, "route")
    with_counts = shards.selectExpr("*", "count(*) OVER (PARTITION BY route) AS n")
    repeats = (
        with_counts.filter("n > 1 OR data IS NULL")
        .drop("n")
        .mapInArrow(find_repeats, _SEGMENT_SCHEMA)
    )

    spans_type = "array<struct<start: long, end: long>>"
    deduplicated = blocks.cogroup(
        repeats.select("block", "offset", "windows").groupBy("block")
    ).applyInArrow(
        remove_block_repeats, f"id long, n_bytes long, spans {spans_type}, kept binary"
    )
    null_id_docs = binary_docs.filter("id IS NULL").selectExpr(
        "id", "octet_length(data)", f"CAST(array() AS {spans_type})", "data"
    )
    return deduplicated.union(null_id_docs).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class _Block:
    """The concatenated documents of one block, sorted so that offsets do not depend on input order."""

    number: int
    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Block":
        table = table.sort_by([("id", "ascending"), ("data", "ascending")])
        return cls(
            table["block"][0].as_py(),
            table["id"].to_numpy(),
            *unpack_binary_column(table["data"]),
        )

    def anchors(
        self, window_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start offset, window count and row index of each run of windows sharing an anchor."""
        chunks = sliding_uint64_windows(
            np.append(self.data, np.zeros(window_size, np.uint8))
        )
        n_bytes = len(self.data)
        is_run_start = np.zeros(n_bytes + 1, bool)
        anchors = [np.zeros(0, np.uint64)]
        is_run_start[self.offsets] = is_run_start[::_SEGMENT_WINDOWS] = True
        for start in range(0, n_bytes, _HASH_BATCH_SIZE):
            end = min(start + _HASH_BATCH_SIZE, n_bytes)
            minimizers = _compute_minimizers(
                chunks[start : end + window_size - 1], window_size
            )
            is_run_start[start + 1 : end] |= minimizers[1:] != minimizers[:-1]
            anchors.append(minimizers[is_run_start[start:end]])
        bounds = np.flatnonzero(is_run_start)
        rows = np.repeat(
            np.arange(len(self.ids)), np.diff(np.searchsorted(bounds, self.offsets))
        )
        counts = (
            np.minimum(bounds[1:], self.offsets[rows + 1] - window_size + 1)
            - bounds[:-1]
        )
        nonempty = np.flatnonzero(counts > 0)
        return (
            mix_hashes(np.concatenate(anchors)[nonempty]),
            bounds[nonempty],
            counts[nonempty],
            rows[nonempty],
        )


def _compute_minimizers(chunks: np.ndarray, window_size: int) -> np.ndarray:
    """Return the smallest k-gram hash in each window, where k is 3/5 of the window size.

    Both the k-gram hashes and the sliding minimum are computed by repeatedly doubling the covered width.
    """
    kgram_size = math.ceil(0.6 * window_size)
    width = min(kgram_size, 8)
    hashes = mix_hashes(chunks & np.uint64((1 << 8 * width) - 1))
    while width < kgram_size:
        step = min(width, kgram_size - width)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        width = width + step
    while width < window_size:
        step = min(width - kgram_size + 1, window_size - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes[: len(chunks) - window_size + 1]


def _hash_route(*parts: np.ndarray) -> np.ndarray:
    """Hash ``parts`` element-wise into even, non-negative routes."""
    route = np.ones(len(parts[0]), np.uint64)
    for part in parts:
        route = mix_hashes(route * GOLDEN_RATIO_64 + part.astype(np.uint64))
    return (route >> 33 << 1).astype(np.int64)


def _assign_routes(
    blocks: np.ndarray,
    counts: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    per_shard: int,
) -> np.ndarray:
    """Route each anchor by the first two blocks that contain it, salting frequent anchors with the source block.

    Passages that occur in nearly every block share the same first two blocks, so their counts in a few fixed blocks
    are also hashed in to separate them.
    """
    min_shards = np.ceil(np.add.reduceat(counts, starts, dtype=np.int64) / per_shard)
    n_shards = np.repeat(1 << np.ceil(np.log2(min_shards)).astype(np.int64), lengths)
    count_signatures = np.add.reduceat(
        _hash_route(blocks, counts) * (blocks < _PROFILED_BLOCKS), starts
    )
    base_routes = np.repeat(
        _hash_route(blocks[starts], blocks[starts + 1], count_signatures), lengths
    )
    return _hash_route(base_routes, n_shards, blocks % n_shards) | (n_shards > 1)


def _extract_segments(
    block: _Block, route_table: pa.Table, exchange: KeyExchange, window_size: int
) -> pa.Table:
    """Extract the windows whose anchors occur in multiple documents, merging adjacent runs with the same route."""
    anchors, starts, counts, rows = block.anchors(window_size)
    keys = exchange.keys(anchors)
    routes = np.full(len(anchors), _NO_ROUTE)
    order = stable_argsort(keys)
    run_starts, run_lengths = find_runs(keys[order])
    run_starts = run_starts[run_lengths > 1]
    run_lengths = run_lengths[run_lengths > 1]
    is_multi_doc = rows[order[run_starts]] != rows[order[run_starts + run_lengths - 1]]
    routes[
        order[concat_ranges(run_starts[is_multi_doc], run_lengths[is_multi_doc])]
    ] = _hash_route(np.array([block.number]))
    matched, assigned_routes = exchange.look_up(route_table, keys)
    routes[matched] = assigned_routes

    run_starts, _ = find_runs((rows << 33) + routes)
    n_windows = np.add.reduceat(counts, run_starts)[routes[run_starts] != _NO_ROUTE]
    run_starts = run_starts[routes[run_starts] != _NO_ROUTE]
    data = pack(
        block.data[concat_ranges(starts[run_starts], n_windows + window_size - 1)],
        lengths_to_offsets(n_windows + window_size - 1),
    )
    block_numbers = np.full(len(run_starts), block.number)
    return pa.table(
        [
            routes[run_starts],
            block_numbers,
            starts[run_starts],
            n_windows,
            block.ids[rows[run_starts]],
            data,
        ],
        _SEGMENT_COLUMNS,
    )


def _deduplicate_segments(shards: DataFrame) -> DataFrame:
    """Null out ``data`` in identical segments, except for those with the smallest id.

    The nulled segments are duplicates in their entirety, so they can skip the suffix sort.
    """
    return shards.withColumn(
        "data", expr("if(id = min(id) OVER (PARTITION BY route, data), data, NULL)")
    )


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], min_bytes: int, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's runs of duplicate windows, plus the unmatched windows of salted anchors for the second pass."""
    text = Tape(np.uint16, memory_bytes)
    doc_ids = Tape(np.int64, memory_bytes)
    metadata_queue = SpillQueue(memory_bytes)
    for batch in batches:
        yield pa.record_batch(
            batch.filter(batch["data"].is_null()).columns, _SEGMENT_COLUMNS
        )
        batch = batch.filter(batch["data"].is_valid())
        for row_slice in iter_row_slices(
            unpack_binary_column(batch["data"])[1], max(1, memory_bytes // 32)
        ):
            data, offsets = unpack_binary_column(batch["data"][row_slice])
            text.append(
                np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
            )
            doc_ids.append(
                np.repeat(batch["id"][row_slice].to_numpy(), np.diff(offsets) + 1)
            )
            metadata_queue.push(
                0,
                np.concatenate(
                    [column[row_slice].to_numpy() for column in batch.columns[:-1]]
                ),
            )
    if not text.length:
        return

    symbols = text.append_zeros(min_bytes + 1).finish()
    repeat_mask = _mark_repeats(
        symbols, doc_ids.append_zeros(1).finish(), min_bytes, memory_bytes
    )
    text_offset = 0
    while metadata_queue.holds(0):
        metadata = metadata_queue.pop(0, enough=1).reshape(
            len(_SEGMENT_COLUMNS) - 1, -1
        )
        routes, n_windows = metadata[0], metadata[3]
        starts = text_offset + lengths_to_offsets(n_windows + min_bytes)
        positions = concat_ranges(starts[:-1], n_windows)
        text_offset = starts[-1]
        is_repeat = repeat_mask[positions]

        repeat_positions = positions[is_repeat]
        run_starts, run_lengths = find_runs(
            repeat_positions - np.arange(len(repeat_positions))
        )
        yield _build_segment_batch(
            metadata,
            starts,
            repeat_positions[run_starts],
            run_lengths,
            pa.nulls(len(run_starts), pa.binary()),
        )
        unmatched = positions[~is_repeat & np.repeat(routes % 2 == 1, n_windows)]
        data = (
            np.lib.stride_tricks.sliding_window_view(symbols, min_bytes)[unmatched]
            - _FIRST_BYTE
        )
        data = pack(
            data.astype(np.uint8).ravel(), min_bytes * np.arange(len(unmatched) + 1)
        )
        yield _build_segment_batch(
            metadata, starts, unmatched, np.ones(len(unmatched), np.int64), data
        )


def _build_segment_batch(
    metadata: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    n_windows: np.ndarray,
    data: pa.Array,
) -> pa.RecordBatch:
    """Build a batch of segments that begin at ``positions`` in a shard's text.

    ``metadata`` and ``starts`` give the column values and text offsets of the source segments.
    """
    source_indices = np.searchsorted(starts, positions, "right") - 1
    routes, blocks, offsets, _, ids = metadata[:, source_indices]
    return pa.record_batch(
        [
            routes,
            blocks,
            offsets + positions - starts[source_indices],
            n_windows,
            ids,
            data,
        ],
        _SEGMENT_COLUMNS,
    )


def _mark_repeats(
    symbols: np.ndarray, doc_ids: np.ndarray, window_size: int, memory_bytes: int
) -> np.ndarray:
    """Flag the suffixes that share their first ``window_size`` symbols with a suffix from a smaller document id."""
    repeat_mask = Tape(np.bool_, memory_bytes).append_zeros(len(doc_ids)).finish()
    pending = np.zeros(0, np.int64)
    for positions, lcp in iter_sorted_suffixes(
        symbols, 256 + _FIRST_BYTE, window_size, memory_bytes
    ):
        positions = np.append(pending, positions)
        is_group_start = np.append(np.zeros(len(pending), bool), lcp < window_size)
        is_group_start[0] = True
        group_starts = np.flatnonzero(is_group_start)
        ids = doc_ids[positions]
        is_repeat = ids > np.repeat(
            np.minimum.reduceat(ids, group_starts),
            np.diff(group_starts, append=len(ids)),
        )
        repeat_mask[positions[is_repeat]] = True
        pending = positions[group_starts[-1] :][~is_repeat[group_starts[-1] :]]
    return repeat_mask


def _remove_repeated_spans(
    block: _Block, repeats: pa.Table, window_size: int
) -> pa.Table:
    """Merge a block's duplicate windows into maximal spans within each document, and remove those spans."""
    repeats = repeats.sort_by("offset")
    starts = repeats["offset"].to_numpy()
    ends = starts + repeats["windows"].to_numpy() + window_size - 1
    rows = np.searchsorted(block.offsets, starts, "right") - 1
    prev_max_ends = np.append(-1, np.maximum.accumulate(ends))[:-1]
    group_starts = np.flatnonzero(
        (starts > prev_max_ends) | (np.diff(rows, prepend=-1) > 0)
    )
    starts = starts[group_starts]
    ends = np.maximum.reduceat(ends, group_starts)
    rows = rows[group_starts]

    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    span_offsets = np.searchsorted(rows, np.arange(len(block.offsets)))
    kept_bytes = pack(
        block.data[keep_mask],
        block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    spans = pa.StructArray.from_arrays(
        [starts - block.offsets[rows], ends - block.offsets[rows]], ["start", "end"]
    )
    spans = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    return pa.table(
        {
            "id": block.ids,
            "n_bytes": np.diff(block.offsets),
            "spans": spans,
            "kept": kept_bytes,
        }
    )
