"""Join stored QA and PROD column profiles and run 14 comparison tests on each pair.

A test returns a single space on success and ``<qa> <> <prod>`` on failure. A null on either side
passes, unless ``MISSING_VALUE_DEFAULTS`` supplies a default for PROD. See
``table_parity.operators.strict`` for a comparison that avoids this and other false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_parity.functions.exact import METRIC_TYPE, pct_variance
from table_parity.functions.names import to_aliased_columns, quoted, table_path
from table_parity.functions.text import as_text
from table_parity.operators.joins import join_skewed
from table_parity.schemas import (
    COLUMN_KEY,
    PROFILE_SCHEMA,
    QA_DATABASE,
    COMPARED_FIELDS,
)

PASSED = " "

# Defaults for null PROD values, in the tests where a missing value must fail.
MISSING_VALUE_DEFAULTS = {
    "column_default": "'MISSING'",
    "total_tbl_row_count": "-1",
    "distinct_values_count": "-1",
    "hash_agg": "'MISSING'",
}

# Metrics that also report a percent variance, mapped to the output column name.
VARIANCE_COLUMNS = {
    "average_value": "average_value_pct_variance",
    "median_value": "median_value_pct_variance",
    "distinct_values_count": "distinct_values_pct_variance",
}

QA_PATH = table_path("qa_database_name", "qa_schema_name", "qa_table_name")

_HEADER_COLUMNS = (
    "qa.column_name",
    "qa.data_type",
    "qa.run_id",
    "qa.total_tbl_row_count AS qa_row_count",
    "prod.total_tbl_row_count AS prod_row_count",
)
_CONTEXT_COLUMNS = (
    "qa.table_database AS qa_database_name",
    "qa.table_schema AS qa_schema_name",
    "qa.table_name AS qa_table_name",
    "qa.update_ts AS qa_profile_timestamp",
    "prod.table_database AS prod_database",
    "prod.table_schema AS prod_schema",
    "prod.table_name AS prod_table_name",
    "prod.update_ts AS prod_profile_timestamp",
    "qa.job_name",
    "prod.float_precision AS prod_float_precision",
    "prod.table_filter AS prod_table_filter",
)
_PAIR_ID_COLUMNS = (
    "qa.run_id",
    f"{table_path('qa.table_database', 'qa.table_schema', 'qa.table_name')} AS qa_table_path",
    f"{table_path('prod.table_database', 'prod.table_schema', 'prod.table_name')} AS prod_table_path",
    "qa.column_name",
)


def in_database(database: str = QA_DATABASE) -> Column:
    """Return an ``is_qa`` condition matching the tables in ``database``. This is the default condition."""
    return F.col("table_database") == database


def with_table_prefix(prefix: str) -> Column:
    """Return an ``is_qa`` condition matching table names that start with ``prefix``."""
    return F.col("table_name").startswith(prefix)


def with_table_suffix(suffix: str) -> Column:
    """Return an ``is_qa`` condition matching table names that end with ``suffix``."""
    return F.col("table_name").endswith(suffix)


def side_rule(is_qa: Column | None) -> Column:
    """Return ``is_qa``, or the default condition if it is None."""
    return in_database() if is_qa is None else is_qa


def qa_profiles(profiles: DataFrame, is_qa: Column | None = None) -> DataFrame:
    """Return the profile rows of the QA (rebuilt) tables."""
    return profiles.filter(side_rule(is_qa))


def prod_profiles(profiles: DataFrame, is_qa: Column | None = None) -> DataFrame:
    """Return the profile rows of all non-QA tables."""
    return profiles.filter(~side_rule(is_qa))


def filter_active_columns(profiles: DataFrame) -> DataFrame:
    """Return the active profile rows. Any ``is_active`` value other than exactly 'YES' counts as inactive."""
    return profiles.filter("is_active = 'YES'")


def pair_profiles(
    qa: DataFrame, prod: DataFrame, also_on: Sequence[str] = (), lazy: bool = False
) -> DataFrame:
    """Left join active QA rows to PROD rows on run and case-insensitive column name.

    The table name is not a join key, so a rebuilt table may have a different name. If a run contains
    several table pairs, pass ``also_on=["table_name"]`` to match them separately. Reference the
    fields of each side as ``qa.<field>`` and ``prod.<field>``.

    Join keys are counted eagerly so that skewed keys can be split. Set ``lazy`` to skip this when
    the data has no skew or a later filter will keep few rows.
    """
    join_keys = ["run_id", "paired_name", *also_on]
    qa, prod = (
        df.selectExpr("*", "upper(column_name) AS paired_name").alias(side)
        for side, df in (("qa", filter_active_columns(qa)), ("prod", prod))
    )
    return (
        qa.join(prod, join_keys, "left")
        if lazy
        else join_skewed(qa, prod, join_keys, "left")
    )


def field_test(field: str) -> str:
    """Return SQL for the test result of one of the ``COMPARED_FIELDS`` on a ``pair_profiles`` row."""
    qa, prod = (
        as_text(value, PROFILE_SCHEMA[field].dataType) for value in _side_exprs(field)
    )
    # Neither side is null on a mismatch. A plain concat would make the join's generated code too large for the JIT compiler.
    return f"IF({_mismatch_condition(field)}, concat_ws(' <> ', {qa}, {prod}), '{PASSED}') AS {field}_test"


def field_variance(field: str) -> str:
    """Return SQL for the percent variance of a ``VARIANCE_COLUMNS`` metric. It is informational and never a failure."""
    return (
        f"{pct_variance(f'qa.{field}', f'prod.{field}')} AS {VARIANCE_COLUMNS[field]}"
    )


def num_measures_failed() -> str:
    """Return SQL for the number of failed tests on a ``pair_profiles`` row, from 0 to 14."""
    return (
        " + ".join(
            f"IF({_mismatch_condition(field)}, 1L, 0L)" for field in COMPARED_FIELDS
        )
        + " AS num_measures_failed"
    )


def compare_columns(
    profiles: DataFrame,
    is_qa: Column | None = None,
    also_on: Sequence[str] = (),
    lazy: bool = False,
) -> DataFrame:
    """Return one row per ``pair_profiles`` pair, with its test results, variances and metadata from both sides."""
    return _build_profile_pairs(profiles, is_qa, also_on, lazy).selectExpr(
        *_comparison_exprs()
    )


def compare_distinct(
    profiles: DataFrame, is_qa: Column | None = None, also_on: Sequence[str] = ()
) -> DataFrame:
    """Return a deduplicated ``compare_columns`` for jobs that only count rows. Each row represents ``copies`` identical rows.

    Concurrent profiler calls can write duplicate rows, each of which matches again in the join.
    Deduplicating first avoids this fan-out. Rows with the same run, table and column are duplicates,
    so only those fields form the deduplication key, and other fields are read only if the job uses them.
    """
    non_key_aggs = {
        name: f"any_value({quoted(name)})"
        for name in profiles.columns
        if name not in COLUMN_KEY
    }
    pairs_df = _build_profile_pairs(
        profiles.groupBy(*COLUMN_KEY).agg(
            *to_aliased_columns(**non_key_aggs, copies="count(*)")
        ),
        is_qa,
        also_on,
    )
    return pairs_df.selectExpr(
        *_comparison_exprs(), "qa.copies * coalesce(prod.copies, 1) AS copies"
    )


def comparison_sql(qa: str, prod: str) -> str:
    """Return ``compare_columns`` as a SQL query over two named relations, for use in a view."""
    return f"""SELECT {", ".join(_comparison_exprs())}
        FROM {qa} qa LEFT JOIN {prod} prod
            ON qa.run_id = prod.run_id AND upper(qa.column_name) = upper(prod.column_name)
        WHERE qa.is_active = 'YES'"""


def check_pairs(
    profiles: DataFrame, *checks: str, is_qa: Column | None = None
) -> DataFrame:
    """Return the run, table paths and column name of each pair, with the given test or variance expressions.

    Only the stored fields that the ``checks`` use are read.
    """
    return _build_profile_pairs(profiles, is_qa).selectExpr(*_PAIR_ID_COLUMNS, *checks)


def variances_over_tolerance(
    profiles: DataFrame, tolerance: float, is_qa: Column | None = None
) -> DataFrame:
    """Return one row per pair and metric whose absolute variance exceeds ``tolerance`` percent."""
    metric_structs = ", ".join(
        f"""struct('{field}' AS metric_name,
                   CAST(qa.{field} AS {METRIC_TYPE}) AS qa_value,
                   CAST(prod.{field} AS {METRIC_TYPE}) AS prod_value)"""
        for field in VARIANCE_COLUMNS
    )
    mismatched_df = check_pairs(
        profiles, f"inline(array({metric_structs}))", is_qa=is_qa
    ).filter("qa_value <> prod_value")
    variance_df = mismatched_df.selectExpr(
        "*", f"{pct_variance('qa_value', 'prod_value')} AS pct_variance"
    )
    return variance_df.filter(F.abs("pct_variance") > tolerance)


def _build_profile_pairs(
    profiles: DataFrame,
    is_qa: Column | None,
    also_on: Sequence[str] = (),
    lazy: bool = False,
) -> DataFrame:
    return pair_profiles(
        qa_profiles(profiles, is_qa), prod_profiles(profiles, is_qa), also_on, lazy
    )


def _side_exprs(field: str) -> tuple[str, str]:
    return f"qa.{field}", (
        f"coalesce(prod.{field}, {MISSING_VALUE_DEFAULTS[field]})"
        if field in MISSING_VALUE_DEFAULTS
        else f"prod.{field}"
    )


def _mismatch_condition(field: str) -> str:
    return " <> ".join(_side_exprs(field))


def _comparison_exprs() -> list[str]:
    result_exprs = []
    for field in COMPARED_FIELDS:
        result_exprs.append(field_test(field))
        if field in VARIANCE_COLUMNS:
            result_exprs.append(field_variance(field))
    return [*_HEADER_COLUMNS, *result_exprs, num_measures_failed(), *_CONTEXT_COLUMNS]
