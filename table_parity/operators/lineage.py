"""Detect renamed columns and copied tables by matching fingerprints in the profile store."""

from pyspark.sql import Column, DataFrame

from table_parity.functions.names import to_aliased_columns, table_path
from table_parity.operators.compare import prod_profiles, qa_profiles
from table_parity.operators.joins import join_aggregated, join_skewed
from table_parity.runtime import checkpointed

# Two columns are considered to hold the same data when these fields match.
SIGNATURE_COLUMNS = ("hash_agg", "total_tbl_row_count")

# Exclude empty and constant columns, whose signatures would produce false matches.
_HAS_INFORMATIVE_SIGNATURE = "hash_agg IS NOT NULL AND total_tbl_row_count IS NOT NULL AND distinct_values_count > 1"


def renamed_column_matches(
    profiles: DataFrame, is_qa: Column | None = None
) -> DataFrame:
    """Return pairs of QA and PROD columns from the same run that have equal signatures and are both unmatched by name."""
    qa = qa_profiles(profiles, is_qa)
    prod = prod_profiles(profiles, is_qa)
    join_keys = ["run_id", *SIGNATURE_COLUMNS]
    candidates = _unmatched_columns(prod, qa, "prod")
    counted = join_aggregated(
        candidates,
        candidates.groupBy(join_keys).agg(*to_aliased_columns(n_candidates="count(*)")),
        join_keys,
    )
    matches = join_skewed(
        checkpointed(_unmatched_columns(qa, prod, "qa")),
        checkpointed(counted),
        join_keys,
    )
    return matches.select(
        "run_id",
        "qa_table_path",
        "qa_column_name",
        "prod_table_path",
        "prod_column_name",
        "n_candidates",
    )


def copied_table_groups(profiles: DataFrame) -> DataFrame:
    """Group tables that share column data, and return each table with its group's minimum path and size.

    Grouping is transitive. Tables with the same signature are each linked to the one with the minimum
    path rather than pairwise, so the edge count grows linearly with the store instead of quadratically.
    """
    signatures = (
        profiles.filter(_HAS_INFORMATIVE_SIGNATURE)
        .selectExpr(*SIGNATURE_COLUMNS, f"{table_path()} AS node")
        .distinct()
    )
    signature_roots = (
        signatures.groupBy(*SIGNATURE_COLUMNS)
        .agg(*to_aliased_columns(root="min(node)", n="count(*)"))
        .filter("n > 1")
    )
    edges = (
        join_aggregated(signatures, signature_roots, SIGNATURE_COLUMNS)
        .filter("node <> root")
        .select("node", "root")
        .distinct()
    )
    tables = profiles.selectExpr(f"{table_path()} AS node").distinct()
    components = connected_components(edges)
    group_sizes = components.groupBy(*to_aliased_columns(group_path="root")).count()
    members = tables.join(components, "node", "left").selectExpr(
        "node AS table_path", "coalesce(root, node) AS group_path"
    )
    return join_aggregated(members, group_sizes, ["group_path"], "left").selectExpr(
        "table_path", "group_path", "coalesce(count, 0) + 1 AS group_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's minimum node, given ``edges`` from a ``node`` to a smaller ``root``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, path lengths halve with each step, and
    neighbours are only ever aggregated, so a high-degree node does not have to fit in one task.
    """
    while True:
        bidirectional = edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        min_neighbours = bidirectional.groupBy("centre").agg(
            *to_aliased_columns(target="least(centre, min(neighbour))")
        )
        large_star = join_aggregated(
            edges, min_neighbours.withColumnRenamed("centre", "root"), ["root"]
        ).select("node", "target")
        min_targets = large_star.groupBy("node").agg(
            *to_aliased_columns(root="min(target)")
        )
        small_star = join_aggregated(large_star, min_targets, ["node"]).selectExpr(
            "IF(target = root, node, target) AS node", "root"
        )
        edges = checkpointed(small_star.distinct())
        endpoints = edges.selectExpr(
            "stack(2, node, 1, root, 0) AS (member, points)"
        ).groupBy("member")
        if (
            endpoints.agg(
                *to_aliased_columns(settled="sum(points) = 0 OR count(*) = 1")
            )
            .filter("NOT settled")
            .isEmpty()
        ):
            return edges


def _unmatched_columns(
    profiles: DataFrame, other_profiles: DataFrame, prefix: str
) -> DataFrame:
    columns = profiles.filter(_HAS_INFORMATIVE_SIGNATURE).selectExpr(
        "run_id",
        "upper(column_name) AS name",
        *SIGNATURE_COLUMNS,
        f"{table_path()} AS {prefix}_table_path",
        f"column_name AS {prefix}_column_name",
    )
    other_names = other_profiles.selectExpr("run_id", "upper(column_name) AS name")
    return join_aggregated(
        columns.distinct(), other_names.distinct(), ["run_id", "name"], "left_anti"
    ).drop("name")
