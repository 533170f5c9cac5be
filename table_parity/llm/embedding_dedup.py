"""Exact near-duplicate detection for embeddings, using int8 quantisation to prune candidate pairs.

Vectors in the same group are compared in tiles. Each unit vector is quantised to int8 with a per-vector scale, and the
norm of the quantisation error bounds the gap between the quantised dot product and the true cosine similarity. Only
pairs that pass this bound are verified in double precision. Tiles emit link counts and component roots, never pairs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.llm import limits
from table_parity.llm.arrays import union_edges
from table_parity.llm.cluster import Scratch, distribute_package, materialize_to_scratch
from table_parity.llm.components import connected_components
from table_parity.llm.tiles import TILE_KEYS, split_tile_sides, replicate_to_tiles
from table_parity.operators.joins import join_aggregated

THRESHOLD = 0.93
INT8_MAX = 127
# Safety margin, well above the double-precision rounding error in computing the upper bound.
SIMILARITY_TOLERANCE = 1e-9

IS_VALID_VECTOR_EXPR = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, within: str | None = "label"
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the minimum id in the component) and a ``kept`` flag per ``vec_id``.

    Two rows are linked when they have the same non-null value in the ``within`` column and their ``embedding`` values
    have a cosine similarity of at least ``threshold``. Vectors that are null, empty or zero, or contain a null or
    non-finite element, are never linked, nor are vectors of different dimensions. Identical vectors are deduplicated
    before comparison and are always linked. Duplicate rows count once, rows with a null id are dropped, and other
    columns are ignored.
    """
    group_col = F.col(within) if within else F.lit(0)
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.struct(group_col, "embedding").alias("row")
    ).dropna()
    rows = (
        rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")
    )
    rows = rows.toDF("vec_id", "label", "vector").selectExpr(
        "*",
        f"if(label IS NOT NULL AND {IS_VALID_VECTOR_EXPR}, unhex(md5(to_json(struct(label, vector)))), NULL) AS digest",
    )
    with Scratch(vectors.sparkSession, "vectors") as scratch:
        rows = scratch.table(rows)
        valid_rows = rows.filter("digest IS NOT NULL")
        duplicate_groups = valid_rows.groupBy("digest").agg(
            F.expr("min(vec_id) AS first_id"), F.expr("count(*) AS copies")
        )
        members = join_aggregated(
            valid_rows.select("vec_id", "digest"), duplicate_groups, ["digest"]
        ).drop("digest")
        singletons = rows.filter("digest IS NULL").selectExpr(
            "vec_id", "vec_id AS first_id", "1L AS copies"
        )
        members = materialize_to_scratch(members.union(singletons), "vector-copies")
        distinct_vectors = valid_rows.join(
            members.filter("vec_id = first_id"), "vec_id"
        )
        distinct_vectors = distinct_vectors.selectExpr(
            "vec_id", "label", "size(vector) AS length", "vector", "copies"
        )
        tile_results = materialize_to_scratch(
            _compare_all_tiles(scratch.table(distinct_vectors), threshold),
            "vector-links",
        )
    link_counts = (
        tile_results.groupBy("vec_id").sum("n_links").toDF("first_id", "n_others")
    )
    components = connected_components(tile_results.select("vec_id", "root")).toDF(
        "first_id", "component"
    )
    joined = join_aggregated(
        members, link_counts.join(components, "first_id"), ["first_id"], "left"
    )
    return joined.selectExpr(
        "vec_id",
        "copies - 1 + coalesce(n_others, 0) AS n_links",
        "coalesce(component, first_id) AS component_id",
        "vec_id = coalesce(component, first_id) AS kept",
    )


class Quantised(NamedTuple):
    """Unit vectors approximated as ``scales * codes``, with the L2 norm of each quantisation error in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantised":
        scales = np.abs(unit_vectors).max(axis=1) / INT8_MAX
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - scales[:, None] * codes, axis=1),
        )

    def upper_bounds(self, left: slice, right: slice) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each pair of left and right vectors.

        For ``u = p + e`` and ``v = q + f``, ``u.v - p.q = e.v + p.f``, which is at most ``|e| + (1 + |e|) |f|``. Only
        floats have fast matrix multiplication, so the codes are cast to a float type that holds their sums exactly.
        """
        exact_dtype = (
            np.float32 if self.codes.shape[1] * INT8_MAX**2 < 1 << 24 else np.float64
        )
        bounds = (
            self.codes[left].astype(exact_dtype)
            @ self.codes[right].astype(exact_dtype).T
            * self.scales[right]
        )
        bounds *= self.scales[left, None]
        bounds += np.outer(1 + self.errors[left], self.errors[right])
        bounds += self.errors[left, None] + SIMILARITY_TOLERANCE
        return bounds


def _compare_all_tiles(distinct_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return one row per tile and linked vector, with its link count and component ``root`` within that tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    distribute_package(distinct_vectors.sparkSession)
    load_expr = (
        f"greatest(length / {limits.BLOCK_COMPONENTS}, 1 / {limits.BLOCK_VECTORS})"
    )
    tiles = replicate_to_tiles(
        distinct_vectors, ["label", "length"], "vec_id", load_expr
    ).groupBy("label", "length", *TILE_KEYS)
    return tiles.applyInArrow(compare_tile, "vec_id long, n_links long, root long")


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile, left, right = split_tile_sides(tile, "vec_id")
    vec_ids = tile["vec_id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    vectors = (
        tile["vector"]
        .chunk(0)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(tile), -1)
    )
    # Scaling by a power of two is lossless and prevents overflow or underflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    quantised = Quantised.of(vectors / np.sqrt(squared_norms)[:, None])
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))

    rows_per_batch, pairs_per_batch = (
        max(1, limits.MAX_CANDIDATE_PAIRS // width)
        for width in (len(tile), vectors.shape[1])
    )
    for row_start in range(0, left.stop, rows_per_batch):
        bounds = quantised.upper_bounds(
            slice(row_start, min(row_start + rows_per_batch, left.stop)),
            slice(right.start, right.stop),
        )
        candidate_pairs = np.argwhere(bounds >= threshold) + (row_start, right.start)
        candidate_pairs = candidate_pairs[candidate_pairs[:, 0] < candidate_pairs[:, 1]]
        for pair_start in range(0, len(candidate_pairs), pairs_per_batch):
            left_idx, right_idx = candidate_pairs[
                pair_start : pair_start + pairs_per_batch
            ].T
            cosines = np.einsum(
                "ij,ij->i", vectors[left_idx], vectors[right_idx]
            ) / np.sqrt(squared_norms[left_idx] * squared_norms[right_idx])
            left_idx = left_idx[cosines >= threshold]
            right_idx = right_idx[cosines >= threshold]
            np.add.at(n_links, left_idx, copy_counts[right_idx])
            np.add.at(n_links, right_idx, copy_counts[left_idx])
            union_edges(roots, left_idx, right_idx)
    has_links = n_links > 0
    return pa.table(
        {
            "vec_id": vec_ids[has_links],
            "n_links": n_links[has_links],
            "root": vec_ids[roots[has_links]],
        }
    )
