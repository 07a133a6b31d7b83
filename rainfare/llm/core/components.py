"""Distributed connected components, computed from an edge list or from candidate groups of any size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from rainfare.functions.expressions import aliased_columns
from rainfare.llm.core.arrays import find_runs
from rainfare.llm.core.groups import hash_bucket, map_groups, salted_join
from rainfare.sources.folders import checkpointed

# Takes a tile's rows and their labels (see ``union_labels``), and returns the labels after merging all linked rows.
Linker = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``id`` of the two-column ``edge_list`` with its ``component``, the smallest reachable id.

    In each iteration, a node keeps only its smallest parent, jumps to that parent's parent, and transfers its other
    edges to its parents. Path lengths halve each time, until every edge points directly to a root.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS id", "least(a, b) AS parent")
    )
    edges = checkpointed(edges.distinct())
    while not _is_star_forest(edges):
        min_parents = edges.groupBy("id").agg(*aliased_columns(lowest="min(parent)"))
        joined = salted_join(
            edges, min_parents.toDF("parent", "above"), "parent", "id", "left"
        ).join(min_parents, "id")
        endpoints_sql = "if(parent = lowest, id, lowest), coalesce(above, parent)"
        updated_edges = joined.selectExpr(
            f"greatest({endpoints_sql}) AS id", f"least({endpoints_sql}) AS parent"
        )
        edges = checkpointed(updated_edges.filter("id != parent").distinct())
    return edges.toDF("id", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, id, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(*aliased_columns(inner="any(is_child) AND count(*) > 1"))
        .filter("inner")
        .count()
        == 0
    )


def connected_components_from_groups(
    members: DataFrame, payloads: DataFrame, link_fn: Linker, part_weight: int
) -> DataFrame:
    """Compute ``connected_components`` over the edges within each group, without materializing all pairs.

    ``members`` has ``group``, ``id`` and ``weight`` columns. ``payloads`` has the columns that ``link_fn`` needs, keyed
    by ``id``. A group whose total weight exceeds ``part_weight`` is hash-partitioned in two independent ways, which
    connects a large cluster of near-duplicates in linear time. Only the members outside the group's largest component
    are then compared with all other members.
    """
    part_counts = (
        members.groupBy("group")
        .agg(*aliased_columns(parts=f"ceil(sum(weight) / {part_weight})"))
        .filter("parts > 1")
    )
    members = checkpointed(
        salted_join(members, part_counts, "group", "id", "left").join(payloads, "id")
    )
    replicated_members = members.selectExpr(
        "*", "id AS label", "explode(if(parts > 1, array(0, 1), array(0))) AS row"
    )
    tiles = replicated_members.withColumn(
        "column", hash_bucket(coalesce("parts", lit(1)), "id", "group", "row")
    )
    components = connected_components(_link_tiles(tiles, link_fn))

    large_group_members = members.filter("parts > 1")
    if large_group_members.count() == 0:
        return components
    labelled_members = large_group_members.join(components, "id", "left").withColumn(
        "label", coalesce("component", "id")
    )
    return connected_components(
        _link_tiles(
            _build_unmerged_tiles(labelled_members, part_weight), link_fn
        ).union(components)
    )


def _build_unmerged_tiles(members: DataFrame, part_weight: int) -> DataFrame:
    """Build tiles that pair each partition outside a group's largest component with every partition of the group.

    The largest component (``core``) is never compared with itself.
    """
    tile_layout = (
        members.groupBy("group", "label")
        .agg(*aliased_columns(weight="sum(weight)"))
        .groupBy("group")
        .agg(
            *aliased_columns(
                core="max_by(label, struct(weight, label))",
                core_parts=f"ceil(max(weight) / {part_weight})",
                stray_parts=f"ceil((sum(weight) - max(weight)) / {part_weight})",
            )
        )
    )
    assignments = salted_join(
        members, tile_layout.filter("stray_parts > 0"), "group", "id"
    ).selectExpr(
        "*",
        "if(label = core, stray_parts + pmod(xxhash64(id), core_parts), pmod(xxhash64(id), stray_parts)) AS own",
        "explode(sequence(0, stray_parts + if(label = core, 0, core_parts) - 1)) AS other",
    )
    return assignments.selectExpr(
        "*", "least(own, other) AS row", "greatest(own, other) AS column"
    )


def _link_tiles(tiles: DataFrame, link_fn: Linker) -> DataFrame:
    """Return at most one edge per label in each tile, pointing to the smallest label it was merged with."""

    def find_spanning_edges(tile: pa.RecordBatch) -> list[np.ndarray]:
        tile = tile.sort_by("label")
        labels = tile["label"].to_numpy()
        starts, lengths = find_runs(labels)
        roots = link_fn(tile, np.repeat(starts, lengths))
        merged_starts = starts[roots[starts] != starts]
        return [labels[merged_starts], labels[roots[merged_starts]]]

    return map_groups(
        tiles, ["group", "row", "column"], find_spanning_edges, ["id", "parent"]
    )
