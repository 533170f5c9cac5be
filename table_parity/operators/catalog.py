"""Metadata queries on the warehouse catalog that require no table scans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.functions.names import to_aliased_columns
from table_parity.operators.columns import SKIPPED_FAMILIES, TREATMENTS
from table_parity.operators.compare import compare_distinct, in_database
from table_parity.operators.joins import join_aggregated
from table_parity.schemas import QA_DATABASE, SCHEMA_FIELDS, TABLE_KEY

COLUMN_DEFINITION_EXPR = f"struct({', '.join(SCHEMA_FIELDS)})"


def profilable_tables(catalog_tables: DataFrame) -> DataFrame:
    """Return the names of the catalog's physical tables, excluding views and ``INFORMATION_SCHEMA``."""
    physical_tables = catalog_tables.filter(
        "contains(table_type, 'TABLE') AND table_schema <> 'INFORMATION_SCHEMA'"
    )
    return physical_tables.selectExpr(
        "table_catalog AS table_database", "table_schema", "table_name"
    )


def discover_columns(
    catalog_columns: DataFrame, catalog_tables: DataFrame
) -> DataFrame:
    """Return every profilable column with its ``treatment`` and the number of profilable columns in its table."""
    join_keys = list(TABLE_KEY)
    columns_df = catalog_columns.withColumnRenamed(
        "table_catalog", "table_database"
    ).filter(~F.col("data_type").isin(*SKIPPED_FAMILIES))
    column_counts = (
        columns_df.groupBy(join_keys)
        .agg(*to_aliased_columns(n_cols="count(*)"))
        .join(profilable_tables(catalog_tables), join_keys)
    )
    treatment_cases = " ".join(
        f"WHEN '{family}' THEN '{treatment}'"
        for family, treatment in TREATMENTS.items()
    )
    return join_aggregated(columns_df, column_counts, join_keys).selectExpr(
        *columns_df.columns,
        "'YES' AS is_active",
        f"CASE data_type {treatment_cases} ELSE 'generic' END AS treatment",
        "n_cols",
    )


def diff_column_definitions(
    first: str, second: str, only_first: str, only_second: str
) -> str:
    """Return SQL that diffs two ``COLUMN_DEFINITION_EXPR`` structs into an array of (field, first value, second value).

    If either struct is null, the array has a single entry with the data type, labeled ``only_first`` or ``only_second``.
    """

    def build_diff_entry(label: str, field: str) -> str:
        return f"struct('{label}', CAST({first}.{field} AS string), CAST({second}.{field} AS string))"

    field_diffs = ", ".join(
        f"IF({first}.{name} <=> {second}.{name}, NULL, {build_diff_entry(name, name)})"
        for name in SCHEMA_FIELDS
    )
    return f"""CASE WHEN {second} IS NULL THEN array({build_diff_entry(only_first, "data_type")})
                    WHEN {first} IS NULL THEN array({build_diff_entry(only_second, "data_type")})
                    WHEN {first} <> {second} THEN array_compact(array({field_diffs})) END"""


def catalog_schema_diff(
    catalog_columns: DataFrame, qa_database: str = QA_DATABASE
) -> DataFrame:
    """Return the schema differences between each QA table and the tables of the same name in other databases."""
    table_keys = ["table_schema", "table_name"]
    column_keys = ["prod_database", *table_keys, "column_name"]
    is_qa = F.col("table_catalog") == qa_database
    qa = catalog_columns.filter(is_qa).selectExpr(
        *table_keys,
        "upper(column_name) AS column_name",
        f"{COLUMN_DEFINITION_EXPR} AS qa",
    )
    prod = catalog_columns.filter(~is_qa).selectExpr(
        "table_catalog AS prod_database",
        *table_keys,
        "upper(column_name) AS column_name",
        f"{COLUMN_DEFINITION_EXPR} AS prod",
    )
    matched_qa = qa.join(
        prod.select("prod_database", *table_keys).distinct(), table_keys
    )
    matched_prod = join_aggregated(prod, qa.select(table_keys).distinct(), table_keys)
    diff_expr = diff_column_definitions(
        "qa", "prod", only_first="only_qa", only_second="only_prod"
    )
    return matched_qa.join(matched_prod, column_keys, "full").selectExpr(
        *column_keys, f"inline({diff_expr}) AS (difference, qa_value, prod_value)"
    )


def migration_status(
    catalog_tables: DataFrame, profiles: DataFrame, qa_database: str = QA_DATABASE
) -> DataFrame:
    """Return the status of every production table, based on the latest run in which both sides finished profiling."""
    join_keys = list(TABLE_KEY)
    prod_key_columns = to_aliased_columns(
        table_database="prod_database",
        table_schema="prod_schema",
        table_name="prod_table_name",
    )
    failures_per_run = (
        compare_distinct(profiles, in_database(qa_database))
        .filter(
            "qa_profile_timestamp IS NOT NULL AND prod_profile_timestamp IS NOT NULL"
        )
        .groupBy(*prod_key_columns, "run_id")
        .agg(*to_aliased_columns(failed="sum(num_measures_failed * copies)"))
    )
    compared_tables = failures_per_run.groupBy(join_keys).agg(
        *to_aliased_columns(
            n_runs="count(*)",
            last_run_id="max(run_id)",
            num_measures_failed="max_by(failed, run_id)",
        )
    )
    profiled_tables = profiles.selectExpr(*join_keys, "true AS profiled").distinct()
    prod_tables = profilable_tables(catalog_tables).filter(~in_database(qa_database))
    return (
        prod_tables.join(compared_tables, join_keys, "left")
        .join(profiled_tables, join_keys, "left")
        .selectExpr(
            "table_database AS table_catalog",
            "table_schema",
            "table_name",
            """CASE WHEN num_measures_failed = 0 THEN 'passing' WHEN num_measures_failed > 0 THEN 'failing'
                    WHEN profiled THEN 'not_compared' ELSE 'never_profiled' END AS status""",
            "coalesce(n_runs, 0) AS n_runs_compared",
            "last_run_id",
            "num_measures_failed",
        )
    )
