"""Row-, cell- and value-level diffs between two tables. Each function takes a ``pair_sheet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from table_parity.functions.names import to_aliased_columns, quoted
from table_parity.functions.text import as_one_line
from table_parity.operators.cells import Sheet, column_name
from table_parity.operators.codes import CODE_COLUMNS
from table_parity.operators.columns import ProfiledColumn
from table_parity.operators.joins import join_prefiltered, union_all
from table_parity.operators.pairs import row_hash, side_counts
from table_parity.runtime import checkpointed


def unmatched_rows(pair: Sheet) -> DataFrame:
    """Return each distinct row whose QA and PROD counts differ after float normalization, with both counts."""
    fields = [column.field for column in pair.columns]
    mismatches_df = (
        _normalize_floats(pair)
        .rows.groupBy(fields)
        .agg(*side_counts("count"))
        .filter("qa_count <> prod_count")
    )
    output_exprs = [
        f"CAST({column.field} AS {column.declared.dataType.simpleString()}) AS {quoted(column.name)}"
        for column in pair.columns
    ]
    return mismatches_df.selectExpr(*output_exprs, "qa_count", "prod_count")


def join_latest_rows(
    pair: Sheet, key: str, version: str, payload: Sequence[str]
) -> DataFrame:
    """Return the ``payload`` of each side's highest-``version`` row per ``key``, as structs ``qa`` and ``prod``.

    ``issue`` is 'only_qa' or 'only_prod' when the key is missing from one side, 'ambiguous' when a side has
    conflicting rows at its latest version, 'changed' when the two rows differ, and null when they match.
    """
    fields = [
        f"{pair.column(version).field} AS version",
        f"{row_hash(pair.columns)} AS hashed",
        *payload,
    ]
    keyed_df = pair.rows.selectExpr(
        "is_qa",
        f"{pair.column(key).normalized} AS key",
        f"struct({', '.join(fields)}) AS row",
    )
    # The rows at the latest version are identical if and only if their max hash equals their min hash.
    inverted_hash_struct = "struct(row.version, ~row.hashed AS reversed)"
    latest_df = keyed_df.groupBy("key").agg(
        *side_counts("rows"),
        *to_aliased_columns(
            qa="max(IF(is_qa, row, NULL))",
            prod="max(IF(is_qa, NULL, row))",
            qa_least=f"~max(IF(is_qa, {inverted_hash_struct}, NULL)).reversed",
            prod_least=f"~max(IF(is_qa, NULL, {inverted_hash_struct})).reversed",
        ),
    )
    issue_expr = """CASE WHEN prod IS NULL THEN 'only_qa'
                    WHEN qa IS NULL THEN 'only_prod'
                    WHEN qa.hashed <> qa_least OR prod.hashed <> prod_least THEN 'ambiguous'
                    WHEN qa.hashed <> prod.hashed THEN 'changed' END"""
    return latest_df.selectExpr(
        "key", "qa_rows", "prod_rows", "qa", "prod", f"{issue_expr} AS issue"
    )


def cell_differences(pair: Sheet, key: str, version: str) -> DataFrame:
    """Diff the latest rows by ``key``, returning one row per differing cell or per key that cannot be matched.

    ``join_latest_rows`` classifies keys by row version and hash, and cell values are fetched only for
    changed keys. If duplicate rows differ only in an unrounded float, the maximum is reported.
    """

    def build_diff_expr(column: ProfiledColumn) -> str:
        qa = f"qa_{column.field}"
        prod = f"prod_{column.field}"
        diff_struct = f"struct({column.id}, {as_one_line(qa, column.dtype)}, {as_one_line(prod, column.dtype)})"
        return f"IF({qa} <=> {prod} OR {column.normalize(qa)} = {column.normalize(prod)}, NULL, {diff_struct})"

    issues_df = join_latest_rows(pair, key, version, []).filter("issue IS NOT NULL")
    issues_df = checkpointed(
        issues_df.selectExpr(
            "key", "issue", "qa.version AS qa_version", "prod.version AS prod_version"
        )
    )
    keyed_df = pair.with_keys(key=pair.column(key).normalized).rows
    latest_df = join_prefiltered(
        keyed_df, issues_df.filter("issue = 'changed'"), ["key"]
    )
    latest_df = latest_df.filter(
        f"{pair.column(version).field} <=> IF(is_qa, qa_version, prod_version)"
    )
    cell_aggs = {
        f"{side}_{column.field}": f"max({column.field}) FILTER (WHERE {side_filter})"
        for side, side_filter in (("qa", "is_qa"), ("prod", "NOT is_qa"))
        for column in pair.columns
    }
    diffs_expr = f"inline_outer(array_compact(array({', '.join(map(build_diff_expr, pair.columns))})))"
    changed_df = latest_df.groupBy("key", "issue").agg(*to_aliased_columns(**cell_aggs))
    changed_df = changed_df.selectExpr(
        "key", "issue", f"{diffs_expr} AS (column_id, qa_value, prod_value)"
    )
    return union_all([changed_df, issues_df.filter("issue <> 'changed'")]).select(
        F.expr(f"key AS {quoted(key)}"),
        column_name(pair.columns),
        "issue",
        "qa_value",
        "prod_value",
    )


def value_frequency_diff(pair: Sheet, top: int = 20) -> DataFrame:
    """Return the ``top`` values per column by frequency difference. Ties are ordered by value, nulls first.

    Strings are counted by hash, and their values are fetched only where the counts differ.
    """
    pair, slots = _normalize_floats(pair), list(pair.slots)
    string_sheet = pair.only(lambda column: column.dtype == StringType())
    non_string_sheet = pair.only(lambda column: column.dtype != StringType())
    mismatch_dfs = (
        [_count_mismatches(non_string_sheet.cells(), list(non_string_sheet.slots))]
        if non_string_sheet.columns
        else []
    )
    if string_sheet.columns:
        (string_slot,) = string_sheet.slots
        hash_columns = to_aliased_columns(
            high=f"xxhash64(octet_length({string_slot}), {string_slot})",
            low=f"xxhash64({string_slot})",
        )
        cells_df = string_sheet.cells().select("*", *hash_columns)
        hash_mismatches_df = checkpointed(_count_mismatches(cells_df, CODE_COLUMNS))
        mismatch_dfs.append(
            join_prefiltered(cells_df, hash_mismatches_df, ["column_id", *CODE_COLUMNS])
            .drop("is_qa", *CODE_COLUMNS)
            .distinct()
        )
    window_spec = f"PARTITION BY column_id ORDER BY abs(qa_count - prod_count) DESC, {', '.join(slots)}"
    # Spark pushes down the rank limit, so each task shuffles at most ``top`` rows per column for this window.
    return (
        union_all(mismatch_dfs)
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter(F.col("place") <= top)
        .select(
            column_name(pair.columns),
            *to_aliased_columns(
                diff_rank="CAST(place AS bigint)",
                value_text=pair.from_slots(as_one_line),
            ),
            "qa_count",
            "prod_count",
        )
    )


def _count_mismatches(cells_df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    return (
        cells_df.groupBy("column_id", *value_columns)
        .agg(*side_counts("count"))
        .filter("qa_count <> prod_count")
    )


def _normalize_floats(pair: Sheet) -> Sheet:
    fields = [f"{column.normalized} AS {column.field}" for column in pair.columns]
    return Sheet(pair.rows.selectExpr(*pair.keys, *fields), pair.columns, pair.keys)
