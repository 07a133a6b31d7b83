"""Training rows packed into matrix blocks, for iterative fits that make many passes over the data.

Transferring individual rows to Python costs far more than the arithmetic of a fit, so it is done only once. The same
step co-locates the rows of each group, so that per-group fitting needs no join.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import from_arrow_schema

from rainfare.functions.expressions import aliased_columns, quoted
from rainfare.sources.folders import checkpointed

# Larger groups are salted into chunks of about this many rows, which separate tasks can process.
CHUNK_ROWS = 50_000

# Upper bound on the average rows per task. Each task adds startup overhead to every pass over the blocks.
TASK_ROWS = 500_000

# Sentinel index for a group whose rows are all in one block.
UNSPLIT = -1


@dataclass(frozen=True, eq=False)
class Block:
    """A batch of rows and their ``labels``. Each row is a column of ``x``: 1 for the intercept, then the features.

    ``codes`` holds each row's index into ``groups``. ``places`` holds each group's index into the list of split groups,
    or ``UNSPLIT``.
    """

    labels: np.ndarray
    x: np.ndarray
    codes: np.ndarray
    groups: pa.Array
    places: np.ndarray


@dataclass(frozen=True, eq=False)
class TrainingBlocks:
    """A table of blocks. For each grouping, ``spread`` lists the groups split across blocks, starting with null."""

    features: Sequence[str]
    spread: Mapping[str, Sequence[str | None]]
    table: DataFrame

    @classmethod
    def pack(
        cls,
        train: DataFrame,
        key: str,
        features: Sequence[str],
        groupings: Sequence[str],
        piece_rows: int = CHUNK_ROWS,
    ) -> "TrainingBlocks":
        """Pack rows that have a ``key``, finite features, a ``label`` and a string column for each grouping.

        The last grouping may have high cardinality, and only its groups with more than ``piece_rows`` rows are split.
        Every group of the other groupings is treated as split, so those should have low cardinality.
        """
        group_columns = {name: f"group{i}" for i, name in enumerate(groupings)}
        finest_column = group_columns[groupings[-1]]
        rows = train.selectExpr(
            f"xxhash64({quoted(key)}) AS lot",
            *(f"{quoted(name)} AS {column}" for name, column in group_columns.items()),
            *(
                f"double({quoted(name)}) AS number{i}"
                for i, name in enumerate(["label", *features])
            ),
        )
        group_sizes = checkpointed(rows.groupBy(*group_columns.values()).count())
        large_groups = (
            group_sizes.groupBy(finest_column)
            .agg(*aliased_columns(n_pieces=f"ceil(sum(count) / {piece_rows:d})"))
            .where("n_pieces > 1")
        )
        split_groups = {
            name: _collect_distinct_groups(
                large_groups if column == finest_column else group_sizes, column
            )
            for name, column in group_columns.items()
        }

        n_cores = train.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(
            (group_sizes.selectExpr("sum(count)").first()[0] or 1)
            / (n_cores * TASK_ROWS)
        )
        with_chunk_counts = rows.join(
            broadcast(large_groups.toDF("large", "n_pieces")),
            expr(f"{finest_column} <=> large"),
            "left",
        )
        salted = with_chunk_counts.selectExpr(
            f"xxhash64({finest_column}, pmod(lot, coalesce(n_pieces, 1))) AS piece",
            *rows.columns[1:],
        )
        sorted_rows = salted.repartition(
            n_cores * tasks_per_core, "piece"
        ).sortWithinPartitions("piece")
        return cls(
            features,
            split_groups,
            checkpointed(_pack_blocks(sorted_rows, list(split_groups.values()))),
        )

    def map(
        self,
        grouping: str,
        function: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``function`` to each partition's blocks, with their group fields taken from ``grouping``."""
        i = list(self.spread).index(grouping)
        n_columns = len(self.features) + 2

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
            for batch in batches:
                for matrix_bytes, codes, groups, split_indices in zip(*batch.columns):
                    matrix = np.frombuffer(matrix_bytes.as_buffer()).reshape(
                        n_columns, -1
                    )
                    group_indices = np.frombuffer(codes.as_buffer(), np.int32).astype(
                        np.intp
                    )
                    yield Block(
                        matrix[0],
                        matrix[1:],
                        group_indices,
                        groups.values,
                        split_indices.values.to_numpy(),
                    )

        selected = self.table.select("numbers", f"codes{i}", f"groups{i}", f"places{i}")
        return selected.mapInArrow(lambda batches: function(unpack(batches)), schema)


def _collect_distinct_groups(df: DataFrame, column: str) -> list[str | None]:
    return [
        None,
        *sorted(row[0] for row in df.select(column).dropna().distinct().collect()),
    ]


def _pack_blocks(
    sorted_rows: DataFrame, split_groups: Sequence[Sequence[str | None]]
) -> DataFrame:
    """Pack sorted rows into one row per block. Input columns: chunk ID, one group per grouping, label, features."""
    split_lookups = [
        {group: index for index, group in enumerate(groups)} for groups in split_groups
    ]
    field_types = {
        "codes": pa.binary(),
        "groups": pa.list_(pa.string()),
        "places": pa.list_(pa.int64()),
    }
    fields = [
        (f"{name}{i}", dtype)
        for i in range(len(split_groups))
        for name, dtype in field_types.items()
    ]
    schema = pa.schema([("numbers", pa.binary()), *fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _align_batches_to_chunks(batches):
            labels, *features = (
                column.to_numpy() for column in rows.columns[1 + len(split_lookups) :]
            )
            block = [np.array([labels, np.ones(len(rows)), *features]).tobytes()]
            for column, lookup in zip(rows.columns[1:], split_lookups):
                encoded = column.combine_chunks().dictionary_encode(
                    null_encoding="encode"
                )
                groups = encoded.dictionary.to_pylist()
                block += [
                    encoded.indices.to_numpy().tobytes(),
                    groups,
                    [lookup.get(name, UNSPLIT) for name in groups],
                ]
            yield pa.record_batch([[value] for value in block], schema=schema)

    return sorted_rows.mapInArrow(pack, from_arrow_schema(schema))


def _align_batches_to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Extend each batch to the end of its last chunk, so that no chunk crosses a batch boundary."""
    buffered = []
    for batch in batches:
        if buffered:
            end = np.searchsorted(
                batch["piece"].to_numpy(),
                buffered[-1]["piece"][-1].as_py(),
                side="right",
            )
            if end < len(batch):
                yield pa.Table.from_batches([*buffered, batch[:end]])
                buffered, batch = [], batch[end:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)
