"""Running aggregates over ordered series that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity import limits
from table_parity.functions.names import to_aliased_columns
from table_parity.operators.joins import join_null_safe
from table_parity.runtime import checkpointed

# Maps each output column name to an aggregate function ("max" or "sum") and its input expression.
Aggregates = Mapping[str, tuple[str, str]]

# SQL templates that merge a within-block aggregate with the carry-over from preceding blocks. Null means no rows.
_MERGE_TEMPLATES = {"max": "greatest({0}, {1})", "sum": "coalesce({0} + {1}, {0}, {1})"}


def with_preceding_aggregates(
    df: DataFrame,
    series_keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Aggregates,
    longest: int,
) -> DataFrame:
    """Add aggregates over all preceding rows in each series. They are null for the first row.

    Taking the max of ``struct(<order_by>, ...)`` gives the previous row. ``order_by`` must be unique
    within a series, and ``longest`` is an upper bound on series length, taken from an actual count.

    Short series use a plain window. Otherwise the rows are range-partitioned into evenly sized
    blocks, which spreads a long series across tasks, and each block's result is merged with the
    carry-over from preceding blocks.
    """
    if longest <= limits.WINDOW_ROWS:
        return df.selectExpr(
            "*", *_preceding_window_exprs(series_keys, order_by, aggregates)
        )

    # Checkpoint to pin each row's block; a retry could otherwise resample the range boundaries.
    blocks_df = checkpointed(
        df.repartitionByRange(*series_keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS block"
        )
    )
    block_totals_df = blocks_df.groupBy(*series_keys, "block").agg(
        *to_aliased_columns(
            **{
                name: f"{agg_func}({expr})"
                for name, (agg_func, expr) in aggregates.items()
            }
        )
    )
    carry_aggs = {
        f"carried_{name}": (agg_func, name)
        for name, (agg_func, _) in aggregates.items()
    }
    carry_df = (
        block_totals_df.selectExpr(
            *series_keys,
            "block",
            *_preceding_window_exprs(
                series_keys,
                ["block"],
                {**carry_aggs, "earlier_block": ("max", "block")},
            ),
        )
        .filter("earlier_block IS NOT NULL")
        .drop("earlier_block")
    )
    within_block_df = blocks_df.selectExpr(
        "*", *_preceding_window_exprs([*series_keys, "block"], order_by, aggregates)
    )
    merge_exprs = {
        name: _MERGE_TEMPLATES[agg_func].format(name, f"carried_{name}")
        for name, (agg_func, _) in aggregates.items()
    }
    # Safe to broadcast: only a block's first series can start in an earlier block, so there is at most one row per block.
    joined_df = join_null_safe(
        within_block_df, F.broadcast(carry_df), [*series_keys, "block"], "left"
    )
    return joined_df.select(*df.columns, *to_aliased_columns(**merge_exprs))


def _preceding_window_exprs(
    partition_by: Sequence[str], order_by: Sequence[str], aggregates: Aggregates
) -> list[str]:
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_spec = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {window_frame}"
    return [
        f"{agg_func}({expr}) OVER ({window_spec}) AS {name}"
        for name, (agg_func, expr) in aggregates.items()
    ]
