"""External-memory induced suffix sorting, or SA-IS (Nong et al., 2009; Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An *LMS* (leftmost S-type) suffix is an
S-type suffix that follows an L-type one. Given the sorted LMS suffixes, an ascending scan induces the order of the
L-type suffixes and a descending scan induces the order of the S-type suffixes. The LMS suffixes are sorted by recursing
on a reduced text in which each LMS substring is replaced by its name (its rank).

The suffix array is never materialised. Tuples of a position and its longest common prefix (LCP) with the preceding
suffix are streamed in chunks through disk-backed priority queues. Texts and per-position tables are memory-mapped
files.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rainfare.llm.core.arrays import distinct, find_runs, stable_argsort
from rainfare.llm.dedup.spill import SpillQueue, Tape

# Each tuple is packed into one integer, with the position in the high bits and the LCP in the low bits.
_LCP_BITS = 16
_UNKNOWN_LCP = (1 << _LCP_BITS) - 1
MAX_LCP = _UNKNOWN_LCP - 1
_WORKING_BYTES_PER_TUPLE = 256


class _SuffixChunk(NamedTuple):
    """Consecutive suffixes from a scan. ``prefixes`` holds their LCPs; ``given`` is true for the scan's seeds."""

    block: int
    positions: np.ndarray
    prefixes: np.ndarray
    given: np.ndarray


@dataclass(frozen=True)
class _RecursionLevel:
    """One level of the recursion: a text of ``length`` symbols that ends with a unique 0 sentinel.

    Block ``b`` of the alphabet covers the symbols ``bounds[b]:bounds[b + 1]``, and suffixes that start with those
    symbols have queue priority ``b``. A block with multiple symbols holds at most one chunk of suffixes.
    """

    text: np.ndarray
    length: int
    bounds: np.ndarray
    memory_bytes: int

    @property
    def chunk(self) -> int:
        return max(2, self.memory_bytes // _WORKING_BYTES_PER_TUPLE)

    def chunks(self, values: np.ndarray) -> Iterator[np.ndarray]:
        return (
            values[start : start + self.chunk]
            for start in range(0, len(values), self.chunk)
        )

    def blocks_at(self, positions: np.ndarray) -> np.ndarray:
        symbols = self.text[positions]
        return (
            symbols
            if self.bounds[-1] < len(self.bounds)
            else np.searchsorted(self.bounds, symbols, "right") - 1
        )


def iter_sorted_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, memory_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of all suffix positions in descending suffix order, with adjacent LCPs capped at ``max_lcp``.

    ``text`` must contain symbols in ``[1, alphabet_size)``, followed by ``max_lcp + 1`` zeros. The suffix at the first
    zero is yielded last. Each queue or array keeps at most ``memory_bytes`` in memory.
    """
    level = _RecursionLevel(
        text, len(text) - max_lcp, np.arange(alphabet_size + 1), memory_bytes
    )
    return ((chunk.positions, chunk.prefixes) for chunk in _sort_level(level, max_lcp))


def _sort_level(level: _RecursionLevel, max_lcp: int) -> Iterator[_SuffixChunk]:
    lms_positions = _find_lms_positions(level)
    sorted_by_substring, reduced_level = _name_lms_substrings(level, lms_positions)
    if reduced_level.bounds[-1] == reduced_level.length:
        return _induce_sort(level, level.chunks(sorted_by_substring), max_lcp)
    return _induce_sort(
        level,
        (lms_positions[chunk.positions] for chunk in _sort_level(reduced_level, 0)),
        max_lcp,
    )


def _find_lms_positions(level: _RecursionLevel) -> np.ndarray:
    """Return the LMS positions, where the symbol value decreases and the next change is an increase."""
    lms_positions = Tape(np.int64, level.memory_bytes)
    run_starts = np.zeros(0, np.int64)
    is_increase = np.zeros(0, bool)
    for start in range(1, level.length, level.chunk):
        symbols = level.text[start - 1 : min(start + level.chunk, level.length)]
        change_offsets = np.flatnonzero(symbols[1:] != symbols[:-1])
        run_starts = np.append(run_starts[-1:], start + change_offsets)
        is_increase = np.append(
            is_increase[-1:], (symbols[1:] > symbols[:-1])[change_offsets]
        )
        lms_positions.append(run_starts[:-1][is_increase[1:] & ~is_increase[:-1]])
    lms_positions.append(np.array([level.length - 1]))
    return lms_positions.finish()


def _name_lms_substrings(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> tuple[np.ndarray, _RecursionLevel]:
    """Return the LMS positions in descending order of LMS substring, and the reduced text of the substrings' ranks."""
    index_lookup = (
        Tape(np.min_scalar_type(len(lms_positions)), level.memory_bytes)
        .append_zeros(level.length // 2 + 1)
        .finish()
    )
    for start in range(0, len(lms_positions), level.chunk):
        positions = lms_positions[start : start + level.chunk]
        index_lookup[positions >> 1] = np.arange(start, start + len(positions))

    sorted_lms = Tape(np.int64, level.memory_bytes)
    name_queue = SpillQueue(level.memory_bytes)
    n_names = 0
    prev_index = len(lms_positions) - 1
    splitters = []
    for _, positions, _, is_l_type in _induce_sort(
        level, level.chunks(lms_positions), 0
    ):
        positions = positions[~is_l_type & (positions > 0)]
        positions = (
            positions[level.text[positions - 1] > level.text[positions]]
            if level.length > 1
            else lms_positions
        )
        if len(positions):
            indices = index_lookup[positions >> 1].astype(np.int64)
            names = (
                n_names
                - 1
                + np.cumsum(
                    _lms_substrings_differ(
                        level.text, lms_positions, np.append(prev_index, indices)
                    )
                )
            )
            name_queue.push_each(
                indices // level.chunk, names * level.chunk + indices % level.chunk
            )
            splitters.append(
                names[-sorted_lms.length % level.chunk :: level.chunk].copy()
            )
            sorted_lms.append(positions)
            n_names = int(names[-1]) + 1
            prev_index = indices[-1]

    reduced_text = Tape(np.int32 if n_names < 2**31 else np.int64, level.memory_bytes)
    while len(items := name_queue.pop(reduced_text.length // level.chunk)):
        names, offsets = np.divmod(items, level.chunk)
        items[offsets] = n_names - 1 - names
        reduced_text.append(items)
    splitters = n_names - 1 - np.concatenate(splitters)
    bounds = distinct(np.concatenate([[0], splitters, splitters + 1]))
    return sorted_lms.finish(), _RecursionLevel(
        reduced_text.finish(), len(lms_positions), bounds, level.memory_bytes
    )


def _lms_substrings_differ(
    text: np.ndarray, lms_positions: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return whether each LMS substring differs from the previous one in ``indices``. The sentinel always differs."""
    starts = lms_positions[indices]
    lengths = lms_positions[np.minimum(indices + 1, len(lms_positions) - 1)] - starts
    differs = (lengths[1:] != lengths[:-1]) | (lengths[1:] == 0)
    pending, offset = np.flatnonzero(~differs), 0
    while len(pending):
        mismatch = text[starts[pending] + offset] != text[starts[pending + 1] + offset]
        differs[pending[mismatch]] = True
        pending = pending[~mismatch & (lengths[pending] > offset)]
        offset = offset + 1
    return differs


def _induce_sort(
    level: _RecursionLevel, descending_lms: Iterable[np.ndarray], max_lcp: int
) -> Iterator[_SuffixChunk]:
    """Yield all suffixes in descending order, with the L-type suffixes marked as ``given``.

    The output is fully sorted only if the LMS suffixes are.
    """
    lms_queue, l_type_queue = (
        SpillQueue(level.memory_bytes, last_first=True) for _ in range(2)
    )
    for positions in descending_lms:
        lms_queue.push_each(
            level.blocks_at(positions), positions << _LCP_BITS | _UNKNOWN_LCP
        )
    for block, positions, lcps, is_seed in _induction_scan(
        level, lms_queue, 1, max_lcp
    ):
        if not is_seed.all():
            # The next scan runs in reverse, so store each suffix's LCP with its successor in this scan.
            l_type_queue.push(
                block,
                (positions << _LCP_BITS | np.append(lcps[1:], _UNKNOWN_LCP))[~is_seed],
            )
    yield from _induction_scan(level, l_type_queue, -1, max_lcp)
    yield _SuffixChunk(
        0, np.array([level.length - 1]), np.zeros(1, np.uint16), np.zeros(1, bool)
    )


def _induction_scan(
    level: _RecursionLevel, seeds: SpillQueue, direction: int, max_lcp: int
) -> Iterator[_SuffixChunk]:
    """Yield the seeds and the suffixes they induce in sorted order, enqueuing each suffix's predecessor in the text.

    LCPs are propagated if ``max_lcp`` is non-zero, which requires one block per symbol.
    """
    induced = SpillQueue(level.memory_bytes)
    prev_position = level.length - 1
    windows = sliding_window_view(level.text, max_lcp + 1)
    for block in range(len(level.bounds) - 1)[::direction]:
        while induced.holds(block) or seeds.holds(block):
            start_block = block + direction
            if level.bounds[block + 1] - level.bounds[block] > 1:
                queued_positions = (
                    queue.pop(block) >> _LCP_BITS for queue in (induced, seeds)
                )
                positions, is_seed = _sort_block(
                    level, block, *queued_positions, direction
                )
                lcps = np.zeros(len(positions), np.uint16)
            else:
                queue, start_block = (
                    (induced, block) if induced.holds(block) else (seeds, start_block)
                )
                items = queue.pop(block, level.chunk)
                positions = items >> _LCP_BITS
                lcps = items.astype(np.uint16)
                is_seed = np.full(len(items), queue is seeds)
            if max_lcp:
                _fill_unknown_lcps(windows, prev_position, positions, lcps)
            _enqueue_predecessors(
                level, induced, positions, lcps, start_block, direction, max_lcp
            )
            prev_position = positions[-1]
            yield _SuffixChunk(block, positions, lcps, is_seed)


def _fill_unknown_lcps(
    windows: np.ndarray, prev_position: int, positions: np.ndarray, lcps: np.ndarray
) -> None:
    """Compute from the text the LCPs that cannot be induced: those of LMS suffixes and each push's first suffix."""
    unknown = np.flatnonzero(lcps == _UNKNOWN_LCP)
    differs = (
        windows[positions[unknown]]
        != windows[np.where(unknown > 0, positions[unknown - 1], prev_position)]
    )
    differs[:, -1] = True
    lcps[unknown] = differs.argmax(axis=1)


def _enqueue_predecessors(
    level: _RecursionLevel,
    queue: SpillQueue,
    positions: np.ndarray,
    lcps: np.ndarray,
    start_block: int,
    direction: int,
    max_lcp: int,
) -> None:
    """Enqueue the predecessors that belong to ``start_block`` or a later block in the scan direction.

    The LCP of two adjacent suffixes in a block is one more than the minimum LCP between their source suffixes.
    """
    blocks = level.blocks_at(positions - 1)
    sources = np.flatnonzero(
        (blocks >= start_block if direction > 0 else blocks <= start_block)
        & (positions > 0)
    )
    if not len(sources):
        return
    sources = sources[stable_argsort(blocks[sources])]
    blocks = blocks[sources]
    items = positions[sources] - 1 << _LCP_BITS
    starts, counts = find_runs(blocks)
    if max_lcp:
        min_lcps = np.minimum.reduceat(np.append(lcps[1:], lcps[0]), sources)[:-1]
        items[1:] |= np.minimum(min_lcps + 1, max_lcp)
        items[starts] |= _UNKNOWN_LCP
    for block, start, count in zip(
        blocks[starts].tolist(), starts.tolist(), counts.tolist()
    ):
        queue.push(block, items[start : start + count])


def _sort_block(
    level: _RecursionLevel,
    block: int,
    induced: np.ndarray,
    seeds: np.ndarray,
    direction: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort a multi-symbol block in memory, returning its suffix positions in scan order and a mask of the seeds.

    This is equivalent to scanning the block symbol by symbol. A suffix induced from within the block is ranked by its
    first symbol and then by its source suffix, whose rank may also be unresolved. Prefix doubling resolves these chains
    in a few sorts.
    """
    low, high = level.bounds[block : block + 2]

    def get_symbol_offsets(positions: np.ndarray) -> np.ndarray:
        return (
            level.text[positions] - low
            if direction > 0
            else high - 1 - level.text[positions]
        )

    positions = [np.concatenate([induced, seeds])]
    offsets = [get_symbol_offsets(positions[0])]
    sources = [np.arange(len(positions[0]))]
    n_queued, n_processed = len(positions[0]), 0
    min_gap = sources[0] >= len(induced)
    while len(positions[-1]):
        prev_offsets = get_symbol_offsets(positions[-1] - 1)
        in_block = np.flatnonzero(
            (prev_offsets >= offsets[-1] + min_gap)
            & (prev_offsets < high - low)
            & (positions[-1] > 0)
        )
        sources.append(n_processed + in_block)
        n_processed = n_processed + len(positions[-1])
        min_gap = 0
        positions.append(positions[-1][in_block] - 1)
        offsets.append(prev_offsets[in_block])

    positions, sources = np.concatenate(positions), np.concatenate(sources)
    origin_codes = np.repeat(
        [0, 2, 1], [len(induced), len(seeds), n_processed - n_queued]
    )
    keys = 3 * np.concatenate(offsets) + origin_codes
    order = stable_argsort(keys)
    ranks = np.empty(n_processed, np.int64)
    ranks[order] = np.arange(n_processed)
    slots = np.flatnonzero(order >= n_queued)
    chained, keys = order[slots], keys[order[slots]]
    while len((key_runs := find_runs(keys))[0]) < len(chained):
        ranks[chained] = np.repeat(slots[key_runs[0]], key_runs[1])
        keys = ranks[chained] * n_processed + ranks[sources[chained]]
        refined_order = stable_argsort(keys)
        chained = chained[refined_order]
        keys = keys[refined_order]
        sources = sources[sources]
    order[slots] = chained
    return positions[order], origin_codes[order] == 2
