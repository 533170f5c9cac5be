"""Test quantised, tiled embedding deduplication against all-pairs cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from table_parity.llm import plans
from table_parity.llm.embedding_dedup import (
    THRESHOLD,
    Quantised,
    find_near_duplicate_vectors,
)
from tests.llm import brute
from tests.samples import INF, NAN, table, tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected_rows(rows: list[tuple]) -> list[tuple]:
    unit_vectors = {}
    for vec_id, vector, label in rows:
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            values /= np.abs(values).max()
            unit_vectors.setdefault((label, len(values)), {})[vec_id] = (
                values / np.linalg.norm(values)
            )
    edges = [
        (a, b)
        for group in unit_vectors.values()
        for a in group
        for b in group
        if a != b and group[a] @ group[b] >= THRESHOLD
    ]
    degrees = Counter(a for a, _ in edges)
    components = brute.components((row[0] for row in rows), edges)
    return sorted(
        (vec_id, degrees[vec_id], component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    )


@pytest.mark.parametrize("length", [2, 64, 1500])
def test_quantised_bound_is_tight_upper_bound_on_cosine(length):
    unit_vectors = np.random.default_rng(length).standard_t(4, (200, length))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    quantised = Quantised.of(unit_vectors)
    margins = (
        quantised.upper_bounds(slice(200), slice(200)) - unit_vectors @ unit_vectors.T
    )
    assert (
        quantised.codes.dtype == np.int8
        and 0 <= margins.min()
        and np.median(margins) < 0.06
    )


def test_handles_threshold_boundary_duplicates_and_edge_case_vectors(
    spark, in_small_pieces
):
    rng = np.random.default_rng(0)
    threshold_angle = np.arccos(THRESHOLD)
    clustered = [
        ((np.ones(8) + rng.normal(0, 0.55, 8)).tolist(), int(i % 5 == 0))
        for i in range(150)
    ]
    near_threshold = [
        ([np.cos(angle), np.sin(angle)], 2)
        for angle in np.cumsum(
            [0, threshold_angle - 1e-7, threshold_angle + 1e-7, threshold_angle - 1e-7]
        )
    ]
    edge_cases = [
        ([1e300, 1e300], 3),
        ([1e-300, 1e-300], 3),
        ([1.0, 1.0, 0.0], 3),
        ([-1.0, -1.0], 3),
    ]
    invalid = [
        (vector, 3)
        for vector in (None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INF, 1.0])
    ]
    labelled_vectors = [
        *clustered,
        *[clustered[1]] * 30,
        *near_threshold,
        *edge_cases,
        *[*invalid, ([1.0, 1.0], None)] * 2,
    ]
    rows = [
        (i - 20, *labelled_vector) for i, labelled_vector in enumerate(labelled_vectors)
    ]
    vectors_df = table(
        spark, VECTORS_SCHEMA, *rows, rows[1], (None, *clustered[1])
    ).selectExpr("*", "0 AS block", "0 AS n_links")
    assert tuples(find_near_duplicate_vectors(vectors_df)) == expected_rows(rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        table(spark, VECTORS_SCHEMA), within=None
    ).isEmpty()


def test_sample_embeddings_match_brute_force(spark, data_dir):
    rows = tuples(plans.read_table(spark, data_dir, "embeddings"))
    assert tuples(plans.embedding_dedup(spark, data_dir)) == expected_rows(rows)
