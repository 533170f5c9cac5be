"""Locate differences between two tables by slice, key or key range.

Each function takes a ``pair_sheet``. All except ``compare_slices`` shuffle only hash sums. Null is a valid slice or key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from table_parity import limits
from table_parity.functions.names import (
    to_aliased_columns,
    names_matching_conditions,
    quoted,
)
from table_parity.operators.cells import Sheet, column_name
from table_parity.operators.codes import CODE_COLUMNS, encode_cells
from table_parity.operators.joins import join_null_safe, join_prefiltered
from table_parity.operators.pairs import (
    cell_hash,
    differs,
    hash_cells,
    row_hash,
    side_counts,
)
from table_parity.runtime import checkpointed


def compare_slices(pair: Sheet, by: str) -> DataFrame:
    """Return each side's row, null and distinct counts, and whether the values match, per ``by`` value and column."""
    frequencies = (
        encode_cells(_with_key_column(pair, by), with_nulls=True)
        .groupBy("key", "column_id", *CODE_COLUMNS)
        .agg(*side_counts("n"))
    )
    aggregates = to_aliased_columns(
        qa_rows="sum(qa_n)",
        prod_rows="sum(prod_n)",
        qa_nulls="sum(IF(low IS NULL, qa_n, 0))",
        prod_nulls="sum(IF(low IS NULL, prod_n, 0))",
        qa_distinct="count_if(low IS NOT NULL AND qa_n > 0)",
        prod_distinct="count_if(low IS NOT NULL AND prod_n > 0)",
        values_match="bool_and(qa_n = prod_n)",
    )
    compared = frequencies.groupBy("key", "column_id").agg(*aggregates)
    return compared.select(
        F.col("key").alias(by), column_name(pair.columns), *compared.columns[2:]
    )


def failed_columns_by_key(pair: Sheet, by: str) -> DataFrame:
    """Return each side's row count and the columns whose value frequencies differ, per ``by`` value.

    This is a single aggregation with fixed-size state per key, so it also supports streaming DataFrames.
    """
    mismatch_flags = to_aliased_columns(
        **{column.field: differs(column.field) for column in pair.columns}
    )
    compared = (
        hash_cells(_with_key_column(pair, by))
        .groupBy("key")
        .agg(*side_counts("rows"), *mismatch_flags)
    )
    failed_names = names_matching_conditions(
        {column.name: column.field for column in pair.columns}
    )
    return compared.withColumn("failed", failed_names).selectExpr(
        f"key AS {quoted(by)}",
        "qa_rows",
        "prod_rows",
        "CAST(size(failed) AS bigint) AS n_columns_failed",
        "array_join(failed, ',') AS failed_columns",
    )


def compare_rows_by_key(pair: Sheet, by: str) -> DataFrame:
    """Return each side's row count and whether whole rows match, per ``by`` value. Supports streaming DataFrames."""
    hashed_rows = _with_key_column(pair, by).rows.selectExpr(
        "is_qa", "key", f"{row_hash(pair.columns)} AS hashed"
    )
    compared = hashed_rows.groupBy("key").agg(
        *side_counts("rows"), *to_aliased_columns(rows_match=f"NOT {differs('hashed')}")
    )
    return compared.withColumnRenamed("key", by)


def whole_row_check(pair: Sheet, by: str) -> DataFrame:
    """Check whether the columns match individually and whether whole rows match, per ``by`` value.

    Values that were swapped between rows pass the first check and fail the second.
    """
    fields = [column.field for column in pair.columns]
    hashed_rows = hash_cells(_with_key_column(pair, by)).selectExpr(
        "*", f"xxhash64({', '.join(fields)}) AS hashed"
    )
    checks = to_aliased_columns(
        columns_match=f"NOT array_contains(array({', '.join(map(differs, fields))}), true)",
        rows_match=f"NOT {differs('hashed')}",
    )
    return (
        hashed_rows.groupBy("key")
        .agg(*side_counts("rows"), *checks)
        .withColumnRenamed("key", by)
    )


def mismatch_ranges(
    pair: Sheet, key: str, min_width: int = 16, fan_out: int = 16, levels: int = 5
) -> DataFrame:
    """Return the ranges of the integer ``key`` where the sides differ, at widths growing by a factor of ``fan_out``.

    A range starts at a multiple of its width and differs if and only if one of its subranges does. The first
    pass checks the coarser half of the widths. The second checks the finer widths within mismatched ranges only.
    """
    widths = [min_width * fan_out**level for level in range(levels)]
    key_field = pair.column(key).field
    fine_widths = widths[: levels // 2]
    coarse_widths = widths[levels // 2 :]

    def find_mismatches(rows: DataFrame, widths: list[int]) -> DataFrame:
        return (
            rows.selectExpr(
                "is_qa",
                f"{key_field} - pmod({key_field}, {widths[0]}) AS start",
                f"{row_hash(pair.columns)} AS h",
            )
            .groupBy("start")
            .agg(*side_counts("rows"), *to_aliased_columns(differs=differs("h")))
            .selectExpr(
                "*",
                f"explode(array({', '.join(f'{width}L' for width in widths)})) AS range_width",
            )
            .groupBy(
                "range_width",
                *to_aliased_columns(range_start="start - pmod(start, range_width)"),
            )
            .agg(
                *to_aliased_columns(
                    qa_rows="sum(qa_rows)",
                    prod_rows="sum(prod_rows)",
                    differs="bool_or(differs)",
                )
            )
            .filter("differs")
            .drop("differs")
        )

    coarse_ranges = checkpointed(find_mismatches(pair.rows, coarse_widths))
    if not fine_widths:
        return coarse_ranges
    rows = pair.rows.selectExpr(
        "*", f"{key_field} - pmod({key_field}, {coarse_widths[0]}) AS range_start"
    )
    candidate_rows = join_prefiltered(
        rows,
        coarse_ranges.filter(f"range_width = {coarse_widths[0]}").select("range_start"),
        ["range_start"],
    )
    return coarse_ranges.union(find_mismatches(candidate_rows, fine_widths))


def filter_to_mismatched_ranges(pair: Sheet, key: str) -> Sheet:
    """Filter ``pair`` to the ranges of ``key`` where the two sides' rows differ.

    This costs a scan but almost no shuffle, and reduces the input to a row-level diff. Rows with the
    same key are kept or dropped together. Non-integer keys are assigned to ranges by hash.
    """
    key_column = pair.column(key)
    numeric_key = (
        key_column.field if key_column.dtype == LongType() else cell_hash(key_column)
    )
    min_key, max_key = pair.rows.selectExpr(
        f"coalesce(min({numeric_key}), 0)", f"coalesce(max({numeric_key}), 0)"
    ).first()
    rows = pair.rows.selectExpr(
        "*",
        f"{numeric_key} div {(max_key - min_key) // limits.SCREEN_RANGES + 1} AS key_range",
    )
    hashed_rows = rows.selectExpr(
        "is_qa", "key_range", f"{row_hash(pair.columns)} AS hashed"
    )
    mismatched_ranges = (
        hashed_rows.groupBy("key_range")
        .agg(*to_aliased_columns(differs=differs("hashed")))
        .filter("differs")
    )
    # Safe to broadcast: at any table size there are at most SCREEN_RANGES ranges, plus partial ones at the ends.
    filtered_rows = join_null_safe(
        rows, F.broadcast(mismatched_ranges), ["key_range"], "semi"
    )
    return Sheet(filtered_rows.drop("key_range"), pair.columns, pair.keys)


def sampled_reconcile(
    pair: Sheet, key: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Estimate each column's mismatch rate across keys by sampling a ``fraction`` of the keys.

    Keys are sampled by hash, so both sides and all reruns select the same keys, with all their rows.
    """
    uniform_hash = F.xxhash64(F.lit(seed), "key") / 2.0**64 + 0.5
    mismatch_flags = to_aliased_columns(
        **{column.field: differs(column.field) for column in pair.columns}
    )
    sampled_keys = (
        hash_cells(_with_key_column(pair, key))
        .filter(uniform_hash < fraction)
        .groupBy("key")
        .agg(*mismatch_flags)
    )
    rate_structs = ", ".join(
        f"struct({column.id}, count(*), avg(CAST({column.field} AS int)))"
        for column in pair.columns
    )
    return (
        sampled_keys.selectExpr(f"array({rate_structs}) AS shares")
        .selectExpr("inline(shares) AS (column_id, n_sampled, differing_share)")
        .select(column_name(pair.columns), "n_sampled", "differing_share")
    )


def _with_key_column(pair: Sheet, name: str) -> Sheet:
    return pair.with_keys(key=pair.column(name).normalized)
