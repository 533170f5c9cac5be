"""Compute the ten column metrics exactly at any table size, either together or in cheaper subsets.

Each column is scanned twice, regardless of the number of columns: once for counts and min/max, and once
for a frequency table, from which distinct counts, means and fingerprints are derived. In large tables,
medians require further scans of the numeric columns, as described in ``table_parity.operators.median``.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_parity import limits
from table_parity.errors import NoProfilableColumnsError
from table_parity.functions.exact import exact_sum, fraction
from table_parity.functions.names import to_aliased_columns
from table_parity.operators.cells import (
    Sheet,
    Stack,
    column_metadata,
    column_name,
    column_text_attribute,
    column_attribute,
)
from table_parity.operators.codes import code_hash, encode_cells
from table_parity.operators.columns import get_profilable_columns
from table_parity.operators.extremes import (
    compute_column_stats,
    empty_column_stats,
    metrics_from_stats,
    merge_column_stats,
)
from table_parity.operators.joins import union_all
from table_parity.operators.median import (
    CellsProvider,
    code_bounds,
    flag_median_rows,
    median_sums,
    search_median,
    full_range_brackets,
    with_median,
)
from table_parity.operators.totals import (
    count_values,
    distinct_metrics,
    fingerprint,
    sum_aggregates,
    terms,
    with_average,
)
from table_parity.runtime import checkpointed
from table_parity.schemas import DEFAULT_PRECISION, METRIC_FIELDS

ColumnNames = Iterable[str] | None


def measure_columns(
    table: DataFrame,
    precision: int = DEFAULT_PRECISION,
    columns: ColumnNames = None,
    by: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the name, position, type family and ten metrics of each profilable column, or only of ``columns``.

    ``by`` maps output names to grouping expressions. Each non-empty slice is then measured
    separately, without additional passes.
    """
    key_names = {f"key{index}": name for index, name in enumerate(by or {})}
    sheet = Sheet.of(
        table, precision, columns, {key: by[name] for key, name in key_names.items()}
    )
    slice_columns = [F.col(key).alias(name) for key, name in key_names.items()]
    return measure_stack(sheet).select(
        *slice_columns, *column_metadata(sheet.columns), *METRIC_FIELDS
    )


def measure_tables(
    tables: Mapping[str, DataFrame], precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Compute the ``measure_columns`` metrics for several tables at once, with their labels in ``table_name``."""
    stack = Stack.of_tables((table, precision) for table in tables.values())
    labels = {
        column.id: label
        for label, sheet in zip(tables, stack.sheets)
        for column in sheet.columns
    }
    table_name = column_text_attribute(
        stack.columns, lambda column: labels[column.id]
    ).alias("table_name")
    return measure_stack(stack).select(
        table_name, *column_metadata(stack.columns), *METRIC_FIELDS
    )


def row_counts(table: DataFrame) -> DataFrame:
    """Return the table's row count alongside each column name, without reading any column data."""
    names = F.lit([column.name for column in get_profilable_columns(table.schema)])
    return table.agg(*to_aliased_columns(total_tbl_row_count="count(*)")).select(
        F.explode(names).alias("column_name"), "*"
    )


def null_counts(table: DataFrame, columns: ColumnNames = None) -> DataFrame:
    """Return each column's null count and its ratio to the row count."""
    sheet = Sheet.of(table, names=columns)
    null_structs = ", ".join(
        f"struct({column.id}, count_if({column.field} IS NULL))"
        for column in sheet.columns
    )
    counts = sheet.rows.agg(
        *to_aliased_columns(n_rows="count(*)", nulls=f"array({null_structs})")
    )
    return counts.selectExpr(
        "n_rows", "inline(nulls) AS (column_id, null_count)"
    ).select(
        column_name(sheet.columns),
        "null_count",
        *to_aliased_columns(null_count_percent=fraction("null_count", "n_rows")),
    )


def counts_and_extremes(table: DataFrame, columns: ColumnNames = None) -> DataFrame:
    """Return each column's row count, null metrics and min/max, without shuffling raw values."""
    sheet = Sheet.of(table, names=columns)
    column_stats = merge_column_stats(
        union_all([compute_column_stats(sheet), empty_column_stats(sheet)]), sheet
    )
    return column_stats.select(
        *column_metadata(sheet.columns), *metrics_from_stats(sheet)
    )


def distinct_counts(
    table: DataFrame, precision: int = DEFAULT_PRECISION, columns: ColumnNames = None
) -> DataFrame:
    """Return each column's exact distinct count and its ratio to the row count."""
    sheet = Sheet.of(table, precision, columns)
    frequencies = union_all(
        [count_values(encode_cells(sheet, with_nulls=True)), sheet.column_ids()]
    )
    totals = frequencies.groupBy("column_id").agg(
        *to_aliased_columns(n_rows="sum(n)", n_distinct="count(low)")
    )
    return totals.select(column_name(sheet.columns), *distinct_metrics(sheet.columns))


def means(
    table: DataFrame, precision: int = DEFAULT_PRECISION, columns: ColumnNames = None
) -> DataFrame:
    """Compute the exact mean of each numeric column in one scan, without shuffling raw values."""
    sheet = Sheet.of(table, precision, columns).numeric()
    sums = (
        terms(encode_cells(sheet), sheet)
        .groupBy("column_id")
        .agg(*sum_aggregates(sheet.columns))
    )
    totals = merge_partial_aggregates([sums, sheet.column_ids()], sheet.group)
    return with_average(totals, sheet.columns).select(
        column_name(sheet.columns), "average_value"
    )


def means_and_medians(
    table: DataFrame, precision: int = DEFAULT_PRECISION, columns: ColumnNames = None
) -> DataFrame:
    """Compute the exact mean, median and value count of each numeric column."""
    sheet = Sheet.of(table, precision, columns).numeric()
    totals = merge_partial_aggregates(
        _with_value_totals(sheet, sheet.column_ids()), sheet.group
    )
    return with_median(with_average(totals, sheet.columns), sheet.columns).select(
        column_name(sheet.columns),
        *to_aliased_columns(n_values="coalesce(n_values, 0)"),
        "average_value",
        "median_value",
    )


def fingerprints(
    table: DataFrame, precision: int = DEFAULT_PRECISION, columns: ColumnNames = None
) -> DataFrame:
    """Compute the fingerprint of each column in one scan, without shuffling raw values."""
    sheet = Sheet.of(table, precision, columns)
    hashes = merge_partial_aggregates(
        [_fingerprints(sheet), sheet.column_ids()], sheet.group
    )
    return hashes.select(
        column_name(sheet.columns),
        *to_aliased_columns(hash_agg="coalesce(hash_agg, '0')"),
    )


def compare_fingerprints(
    pairs: Mapping[str, tuple[DataFrame, DataFrame]], precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Compare the fingerprints of the columns shared by name in each labelled pair of QA and PROD tables."""
    stack = Stack.of_tables(
        (table, precision) for pair in pairs.values() for table in pair
    )
    qa_ids, labels = {}, {}
    for label, qa, prod in zip(pairs, stack.sheets[::2], stack.sheets[1::2]):
        prod_ids_by_name = {column.name.upper(): column.id for column in prod.columns}
        for column in qa.columns:
            if column.name.upper() in prod_ids_by_name:
                qa_ids[column.id] = qa_ids[prod_ids_by_name[column.name.upper()]] = (
                    column.id
                )
                labels[column.id] = label
    shared = stack.only(lambda column: column.id in qa_ids)
    if not shared.columns:
        raise NoProfilableColumnsError("The tables share no column")
    hash_aggregates = to_aliased_columns(
        qa_hash_agg="coalesce(max(IF(own_id = column_id, hash_agg, NULL)), '0')",
        prod_hash_agg="coalesce(max(IF(own_id = column_id, NULL, hash_agg)), '0')",
    )
    qa_id = column_attribute(shared.columns, lambda column: qa_ids[column.id])
    return (
        union_all([_fingerprints(shared), shared.column_ids()])
        .selectExpr("hash_agg", "column_id AS own_id", f"{qa_id} AS column_id")
        .groupBy("column_id")
        .agg(*hash_aggregates)
        .select(
            column_text_attribute(
                shared.columns, lambda column: labels.get(column.id)
            ).alias("table_name"),
            column_name(shared.columns),
            "qa_hash_agg",
            "prod_hash_agg",
            *to_aliased_columns(is_equal="qa_hash_agg = prod_hash_agg"),
        )
    )


def measure_stack(stack: Stack, column_stats: DataFrame | None = None) -> DataFrame:
    """Return the keys, ``column_id`` and ten metrics for each column of ``stack``.

    Pass the result of ``compute_column_stats`` as ``column_stats``, if available, to avoid a scan just to count rows.
    """
    base_stats = compute_column_stats(stack) if column_stats is None else column_stats
    return finalize_metrics(stack, _with_value_totals(stack, base_stats, column_stats))


def finalize_metrics(stack: Stack, partials: Sequence[DataFrame]) -> DataFrame:
    """Derive the ten metrics from ``partials`` that together hold each group's column stats, totals and median sums."""
    totals = merge_partial_aggregates(
        partials if stack.keys else [*partials, empty_column_stats(stack)], stack.group
    )
    return with_median(with_average(totals, stack.columns), stack.columns).select(
        *stack.group,
        "average_value",
        "median_value",
        *metrics_from_stats(stack),
        *distinct_metrics(stack.columns),
        *to_aliased_columns(hash_agg=fingerprint()),
    )


def value_totals(
    stack: Stack,
    base_stats: DataFrame,
    large_ids: set[int],
    get_cells: CellsProvider,
    get_frequencies: CellsProvider,
) -> list[DataFrame]:
    """Return partial aggregates that hold ``base_stats`` and each group's sums, ``n_distinct`` and median sums.

    Small columns are ranked in the same pass. Columns in ``large_ids`` use the iterative median search.
    """
    small_ids = {column.id for column in stack.columns} - large_ids
    group_keys = stack.group
    partials = [base_stats]
    aggregates = [
        *sum_aggregates(stack.columns),
        *to_aliased_columns(n_distinct="count(*)"),
    ]
    if small_ids:
        ranked = flag_median_rows(terms(get_frequencies(small_ids), stack), group_keys)
        partials.append(
            ranked.groupBy(group_keys).agg(*aggregates, *median_sums(stack.columns))
        )
    if not large_ids:
        return partials
    partials.append(
        terms(get_frequencies(large_ids), stack)
        .groupBy(group_keys)
        .agg(*aggregates, *code_bounds())
    )
    totals = checkpointed(merge_partial_aggregates(partials, group_keys))
    return [
        totals,
        search_median(full_range_brackets(totals, group_keys), get_cells, stack),
    ]


def _with_value_totals(
    stack: Stack, base_stats: DataFrame, sizes: DataFrame | None = None
) -> list[DataFrame]:
    def get_cells(column_ids: Collection[int]) -> DataFrame:
        return encode_cells(stack.only(lambda column: column.id in column_ids))

    large_ids = {
        column.id
        for sheet in _find_large_tables(stack, sizes)
        for column in sheet.columns
    }
    return value_totals(
        stack,
        base_stats,
        large_ids,
        get_cells,
        lambda ids: count_values(get_cells(ids), stack.keys),
    )


def _find_large_tables(stack: Stack, sizes: DataFrame | None) -> list[Sheet]:
    """Return the tables in which any slice has too many rows to rank in one task.

    ``sizes`` has ``n_rows`` per slice and ``column_id``. If it is None, rows are counted by reading only the key columns.
    """
    if sizes is None:
        sizes = union_all(
            sheet.rows.groupBy(*sheet.keys).agg(
                *to_aliased_columns(
                    column_id=str(sheet.columns[0].id), n_rows="count(*)"
                )
            )
            for sheet in stack.sheets
        )
    large_columns = (
        sizes.filter(f"n_rows > {limits.WINDOW_ROWS}").select("column_id").distinct()
    )
    large_ids = {column_id for (column_id,) in large_columns.collect()}
    return [sheet for sheet in stack.sheets if sheet.columns[0].id in large_ids]


def _fingerprints(stack: Stack) -> DataFrame:
    """Return the ``column_id`` and ``hash_agg`` of each column that has rows."""
    fingerprint_expr = fingerprint("count(*)", exact_sum(code_hash(stack.columns), "n"))
    return (
        encode_cells(stack, with_nulls=True)
        .groupBy("column_id")
        .agg(*to_aliased_columns(hash_agg=fingerprint_expr))
    )


def merge_partial_aggregates(
    partials: Sequence[DataFrame], group_keys: Sequence[str]
) -> DataFrame:
    """Full outer join ``partials`` in a single shuffle. Each must have at most one row per group."""
    unioned = union_all(partials)
    aggregates = {
        name: f"max({name})" for name in unioned.columns if name not in group_keys
    }
    return unioned.groupBy(*group_keys).agg(*to_aliased_columns(**aggregates))
