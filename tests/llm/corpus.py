"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rainfare.sources.tables import create_local_df

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMN_NAMES = "id key row data block label group digest kept spans score rate component_id n_tokens _salt a.b".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ze".split()


def words(seed: int, count: int, syllables: list[str] = _SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for position in random.Random(seed).sample(range(len(tokens)), n_replacements):
        tokens[position] = f"new{seed}x{position}"
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame, adding a dummy column for each of ``CONFLICTING_COLUMN_NAMES`` it lacks."""
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def components(node_ids: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node id to the smallest id in its connected component."""
    component_ids = {node_id: node_id for node_id in node_ids}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
