"""Find the hashed keys that are shared between blocks of rows.

A corpus has far more keys than documents. To keep the shuffle small, each block deduplicates its keys and packs them
into one row per bucket. A bucket therefore receives even a hot key at most once per block.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import GroupedData

from rainfare.llm.core.arrays import (
    pack,
    concat_ranges,
    find_runs,
    stable_argsort,
    unpack_binary_column,
)

_SCHEMA = "block long, bucket long, keys binary, values binary"

# Takes the block ids and values of the emitted entries, sorted by key and block, and the start and length of each
# key's run. Returns one result per entry.
ResolveFn = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class KeyExchange:
    """A shuffle of keys among ``n_blocks`` blocks, each of which emits one value of ``value_type`` per key."""

    n_blocks: int
    value_type: type

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to a bucket id plus 32 low bits. Hashes that collide after truncation count as one key."""
        return (
            hashes & np.uint64((1 << 32 + (self.n_blocks - 1).bit_length()) - 1)
        ).view(np.int64)

    def run(
        self,
        blocks: GroupedData,
        emit_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        resolve_fn: ResolveFn,
    ) -> GroupedData:
        """Resolve the keys found in multiple blocks and return the results, grouped for a ``cogroup`` with the blocks.

        ``blocks`` must be grouped by a long column named ``block``. ``emit_fn`` returns a block's sorted, distinct keys
        and their values.
        """

        def pack_block(rows: pa.Table) -> pa.Table:
            keys, values = emit_fn(rows)
            starts, _ = find_runs(keys >> 32)
            offsets = np.append(starts, len(keys))
            return pa.table(
                {
                    "block": np.full(len(starts), rows["block"][0].as_py()),
                    "bucket": keys[starts] >> 32,
                    "keys": pack(keys.astype(np.uint32), offsets),
                    "values": pack(values.astype(self.value_type), offsets),
                }
            )

        def resolve_bucket(bucket_rows: pa.Table) -> pa.Table:
            bucket_rows = bucket_rows.sort_by("block")
            keys, offsets = unpack_binary_column(bucket_rows["keys"], np.uint32)
            key_order = stable_argsort(keys)
            starts, lengths = find_runs(keys[key_order])
            shared_indices = key_order[
                concat_ranges(starts[lengths > 1], lengths[lengths > 1])
            ]
            block_ids = np.repeat(bucket_rows["block"].to_numpy(), np.diff(offsets))[
                shared_indices
            ]
            results = resolve_fn(
                block_ids,
                unpack_binary_column(bucket_rows["values"], self.value_type)[0][
                    shared_indices
                ],
                *find_runs(keys[shared_indices])
            )
            block_order = stable_argsort(shared_indices)
            offsets = np.searchsorted(shared_indices[block_order], offsets)
            packed_columns = [
                pack(keys[shared_indices[block_order]], offsets),
                pack(results[block_order].astype(np.int64), offsets),
            ]
            return pa.table(
                [*bucket_rows.columns[:2], *packed_columns], bucket_rows.column_names
            ).filter(np.diff(offsets) > 0)

        return (
            blocks.applyInArrow(pack_block, _SCHEMA)
            .groupBy("bucket")
            .applyInArrow(resolve_bucket, _SCHEMA)
            .groupBy("block")
        )

    @staticmethod
    def look_up(results: pa.Table, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the block's ``keys`` that appear in ``results``, and the resolved values for those keys."""
        low_bits, offsets = unpack_binary_column(results["keys"], np.uint32)
        resolved_keys = (
            np.repeat(results["bucket"].to_numpy() << 32, np.diff(offsets)) | low_bits
        )
        indices = pc.index_in(keys, pa.array(resolved_keys))
        return (
            indices.is_valid().to_numpy(False),
            unpack_binary_column(results["values"], np.int64)[0][
                indices.drop_null().to_numpy()
            ],
        )
