"""Partition each group's pairwise comparisons into bounded-size tiles, so that large groups spread across tasks."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.operators.joins import join_aggregated

TILE_KEYS = ("left_block", "right_block")


def replicate_to_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    load_expr: str,
    passive_expr: str = "false",
) -> DataFrame:
    """Assign each row a ``block`` and replicate it to every tile (``TILE_KEYS``) of its group that uses that block.

    Rows are hash-partitioned into blocks by ``key_col``. ``load_expr`` is the fraction of a block that a row occupies.
    Any two rows of a group are paired in exactly one tile, unless ``passive_expr`` is true for both.
    """
    block_counts = df.groupBy(*group_cols).agg(
        F.expr(f"ceil(sum(if({passive_expr}, 0D, {load_expr}))) AS n_active"),
        F.expr(f"ceil(sum(if({passive_expr}, {load_expr}, 0D))) AS n_passive"),
    )
    replicated = join_aggregated(
        df, block_counts.filter("n_active > 0"), group_cols
    ).selectExpr(
        *df.columns,
        f"if({passive_expr}, n_active + pmod(xxhash64({key_col}), n_passive), pmod(xxhash64({key_col}), n_active)) AS block",
        f"explode(sequence(0, n_active + if({passive_expr}, 0, n_passive) - 1)) AS partner",
    )
    tile_key_exprs = (
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
    )
    return replicated.selectExpr(*df.columns, "block", *tile_key_exprs)


def split_tile_sides(tile: pa.Table, key_col: str) -> tuple[pa.Table, range, range]:
    """Sort a tile deterministically and return it with the row index ranges of its left and right sides.

    Each left row pairs with every right row that has a greater index. In a single-block tile, both sides are the same.
    """
    tile = tile.sort_by(
        [("block", "ascending"), (key_col, "ascending")]
    ).combine_chunks()
    n_left, n_right = (
        pc.sum(pc.equal(tile["block"], tile[side])).as_py() for side in TILE_KEYS
    )
    return tile, range(n_left), range(len(tile) - n_right, len(tile))
