import math
from itertools import combinations

import numpy as np
import pytest

from rainfare.llm.dedup.embeddings import (
    Quantised,
    iter_candidate_pairs,
    group_similar_vectors,
)
from rainfare.llm.jobs import similar_embedding_groups
from rainfare.sources.tables import read_table_with_file_schema
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import components, table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(rows):
    unit_vectors = {
        row_index: np.array(vector) / math.hypot(*vector)
        for row_index, (vec_id, vector) in enumerate(rows)
        if vec_id is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(unit_vectors.items(), 2)
        if len(a) == len(b) and a @ b >= 0.95
    ]
    component_ids = components(
        [row[0] for row in rows], [(rows[i][0], rows[j][0]) for i, j in pairs]
    )
    degrees = np.bincount(np.array(pairs, int).ravel(), minlength=len(rows)).tolist()
    return [
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for (vec_id, _), degree in zip(rows, degrees)
    ]


def rotate_vector(vector, cosine, rng):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


@pytest.mark.parametrize("dims", [3, 64, 1500])
def test_candidate_pairs_have_no_false_negatives_and_few_false_positives(dims):
    rng = np.random.default_rng(dims)
    left = rng.standard_t(3, size=(1100, dims))
    right = np.array(
        [rotate_vector(vector, rng.uniform(0.94, 0.96), rng) for vector in left]
    )
    cosines = left / np.linalg.norm(left, axis=1, keepdims=True) @ right.T
    is_candidate = np.zeros(cosines.shape, bool)
    for i, j in iter_candidate_pairs(Quantised.of(left), Quantised.of(right), 0.95):
        is_candidate[i, j] = True
    assert is_candidate[cosines >= 0.95].all() and cosines[is_candidate].min() > 0.9


def test_groups_match_brute_force_near_threshold_and_on_edge_cases(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 16))
    vectors = [
        *centres,
        *(
            rotate_vector(centre, 0.95 + (-1) ** k * 1e-9, rng)
            for k, centre in enumerate(centres)
        ),
    ]
    vectors += [
        rotate_vector(centres[0], rng.uniform(0.93, 1), rng) for _ in range(120)
    ] + [centres[1]] * 30
    vectors = [
        vector.tolist()
        for vector in (*vectors, centres[2] * 1e300, centres[2] * 1e-300, -centres[2])
    ]
    vectors += 2 * [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0],
    ] + [[1.0, 2.01]]
    rows = [
        *zip(range(len(vectors), 0, -1), vectors),
        (None, vectors[0]),
        (900, [5.0]),
        (900, [5.0]),
    ]
    assert_same_rows(
        group_similar_vectors(table(spark, rows, SCHEMA)), brute_force_dedup(rows)
    )


def test_similar_embedding_groups_job_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        read_table_with_file_schema(spark, small_dir, "embeddings").select(
            "vec_id", "embedding"
        )
    )
    assert_same_rows(
        similar_embedding_groups(spark, small_dir), brute_force_dedup(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert group_similar_vectors(table(spark, [], SCHEMA)).count() == 0
