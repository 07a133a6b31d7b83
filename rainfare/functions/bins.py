"""Numeric binning with right-closed intervals."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rainfare.functions.expressions import double, is_finite, to_sql_literals, quoted


@dataclass(frozen=True)
class Bins:
    """Right-closed bins ``(edges[i], edges[i + 1]]``, indexed from 0.

    A value on an edge falls in the lower bin, which separates dry days (exactly 0 mm) from light rain. MLlib's
    ``Bucketizer`` uses left-closed intervals instead.
    """

    edges: tuple[float, ...]

    def __post_init__(self) -> None:
        if len(self.edges) < 2 or not all(
            low < high for low, high in pairwise(self.edges)
        ):
            raise ValueError(
                f"Bins need two or more strictly rising edges, got {self.edges}"
            )

    @property
    def ids(self) -> range:
        return range(len(self.edges) - 1)

    @property
    def labels(self) -> list[str]:
        return [f"({float(low)}, {float(high)}]" for low, high in pairwise(self.edges)]

    def bin_id(self, column: str) -> Column:
        """Return the bin index, or null if the value is missing, infinite or out of range."""
        value = quoted(column)
        when_clauses = " ".join(
            f"WHEN {value} <= {double(high)} THEN {i}"
            for i, high in enumerate(self.edges[1:])
        )
        return expr(
            f"CASE WHEN NOT {is_finite(value)} OR {value} <= {double(self.edges[0])} THEN NULL {when_clauses} END"
        )

    def label(self, id_column: str = "bin_id") -> Column:
        """Return the interval label for a bin index, such as ``(1.0, 5.0]``."""
        return expr(f"get(array({to_sql_literals(self.labels)}), {quoted(id_column)})")
