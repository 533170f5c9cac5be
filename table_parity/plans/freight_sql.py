"""DuckDB SQL fragments shared by the other ``_sql`` modules.

These are deliberately naive: every cell is cast to text, and medians are read from sorted lists.
They share no code with the Spark jobs they validate.
"""

from collections.abc import Sequence

CHECKED_AT_SQL = "TIMESTAMPTZ '2024-08-01 00:00:00+00'"

# The metrics the reference SQL can reproduce. For fingerprints it can only check whether two are equal.
REPORTED_METRICS = """minimum_value, maximum_value, average_value, median_value, total_tbl_row_count,
    distinct_values_count, distinct_values_percent, null_count, null_count_percent"""

PATH = "table_database || '.' || table_schema || '.' || table_name"


def rounded_ratio(dividend: str, divisor: str, places: int) -> str:
    """Divide two integers and round half away from zero to ``places``. A zero divisor yields null."""
    numerator = f"(({dividend})::HUGEINT * {10**places})"
    denominator = f"nullif({divisor}, 0)::HUGEINT"
    unscaled = f"sign({numerator}) * sign({denominator}) * ((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    return f"(({unscaled})::DECIMAL(38, 0) * {10.0**-places:.{places}f})"


def to_unscaled_integer(decimal_expr: str, places: int) -> str:
    """Round a decimal to ``places`` and convert it to its unscaled integer value."""
    return f"replace(round({decimal_expr}, {places})::DECIMAL(38, {places})::VARCHAR, '.', '')::HUGEINT"


def format_float(text_expr: str) -> str:
    """Convert DuckDB's shortest string representation of a float to the format used in reports."""
    double_expr = f"({text_expr})::DOUBLE"
    significant_digits = (
        f"trim(regexp_replace(split_part({text_expr}, 'e', 1), '[-.]', '', 'g'), '0')"
    )
    return f"""CASE WHEN isnan({double_expr}) THEN 'NaN'
        WHEN isinf({double_expr}) THEN replace({text_expr}, 'inf', 'Infinity')
        WHEN {double_expr} = 0 THEN '0.0'
        WHEN abs({double_expr}) >= 1e-3 AND abs({double_expr}) < 1e7 THEN {text_expr}
        ELSE if({double_expr} < 0, '-', '') || {significant_digits}[1] || '.' || coalesce(nullif({significant_digits}[2:], ''), '0')
            || 'E' || split_part(printf('%.14e', {double_expr}), 'e', 2)::INTEGER END"""


def column_listing_sql(table: str) -> str:
    """List the name, position and type family of each profilable column in a table or subquery."""
    return f"""(SELECT * FROM (
        SELECT column_name, row_number() OVER () AS ordinal_position,
            CASE WHEN column_type LIKE '%]' OR column_type LIKE 'STRUCT%' OR column_type = 'BLOB' THEN NULL
                 WHEN column_type LIKE '%INT%' OR column_type LIKE 'DECIMAL%' THEN 'NUMBER'
                 WHEN column_type IN ('FLOAT', 'DOUBLE') THEN 'FLOAT'
                 WHEN column_type = 'VARCHAR' THEN 'TEXT'
                 WHEN column_type = 'TIMESTAMP WITH TIME ZONE' THEN 'TIMESTAMP_LTZ'
                 WHEN column_type = 'TIMESTAMP' THEN 'TIMESTAMP_NTZ'
                 ELSE column_type END AS data_type
        FROM (DESCRIBE SELECT * FROM {table})) WHERE data_type IS NOT NULL)"""


def cells(table: str, places: int = 3, key: str = "0") -> str:
    """Unpivot ``table`` to one row per cell, with the source row's ``row_id`` and ``key``.

    ``value`` is used for comparisons and ``number`` for means. ``shown`` is the display text of
    the raw cell, and ``rank_key`` is its type-aware sort key.
    """
    return f"""(SELECT row_id, key, column_name, ordinal_position, data_type,
        CASE data_type WHEN 'FLOAT' THEN raw::DOUBLE END AS real,
        CASE WHEN data_type = 'NUMBER' THEN raw::DECIMAL(38, 10)
             WHEN isnan(real) THEN 0
             WHEN abs(real) < 1e28 THEN raw::DECIMAL(38, {places})::DECIMAL(38, 10) END AS number,
        CASE data_type WHEN 'TIMESTAMP_LTZ' THEN make_timestamp(epoch_us(raw::TIMESTAMPTZ))::VARCHAR
             ELSE raw END AS text,
        coalesce(number::VARCHAR, text) AS value,
        CASE data_type WHEN 'FLOAT' THEN {format_float("raw")} ELSE replace(text, chr(10), ' ') END AS shown,
        CASE WHEN raw IS NOT NULL THEN {{'real': real, 'number': number, 'text': text}} END AS rank_key
    FROM (
        SELECT row_id, key, COLUMNS(* EXCLUDE (row_id, key))::VARCHAR
        FROM (SELECT row_number() OVER () AS row_id, {key} AS key, * FROM {table})
    ) UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (row_id, key))))
    JOIN {column_listing_sql(table)} USING (column_name))"""


def shipment_cells_sql(key: str = "0", places: int = 3) -> str:
    """Union the ``cells`` of both shipments tables, tagged with ``is_qa``."""
    return f"""(SELECT true AS is_qa, * FROM {cells("qa_shipments", places, key)}
        UNION ALL SELECT false, * FROM {cells("prod_shipments", places, key)})"""


def cell_metrics_sql(cells_relation: str, places: int = 3) -> str:
    """Compute metrics per key and column. The fingerprint is DuckDB-specific and only valid for equality checks."""

    def divide_at_column_precision(
        dividend: str, divisor: str, dividend_scale: int = 0
    ) -> str:
        float_ratio = rounded_ratio(
            dividend, f"({divisor}) * {10**dividend_scale}::HUGEINT", places
        )
        default_ratio = f"{rounded_ratio(dividend, divisor, 10 - dividend_scale)} * {10.0**-dividend_scale:.{dividend_scale}f}"
        ratio = f"CASE data_type WHEN 'FLOAT' THEN {float_ratio}::DECIMAL(38, 10) ELSE {default_ratio} END"
        return f"coalesce({ratio}, 0)::DECIMAL(38, 10)"

    default_value = "if(data_type IN ('NUMBER', 'FLOAT'), '0', '')"
    sorted_values = "list_sort(list(number) FILTER (number IS NOT NULL))"
    middle_sum = " + ".join(
        to_unscaled_integer(f"{sorted_values}[{rank}]", 10)
        for rank in ("(n_values + 1) // 2", "n_values // 2 + 1")
    )
    return f"""(SELECT key, column_name, ordinal_position, data_type, count(number) AS n_values,
        coalesce(arg_min(shown, rank_key), {default_value}) AS minimum_value,
        coalesce(arg_max(shown, rank_key), {default_value}) AS maximum_value,
        {divide_at_column_precision(f"sum({to_unscaled_integer('number', 10)})", "n_values", dividend_scale=10)} AS average_value,
        coalesce({rounded_ratio(middle_sum, "2", 0)} * 0.0000000001, 0)::DECIMAL(38, 10) AS median_value,
        count(*) AS total_tbl_row_count,
        count(DISTINCT value) AS distinct_values_count,
        {divide_at_column_precision("distinct_values_count", "count(*)")} AS distinct_values_percent,
        count(*) - count(value) AS null_count,
        {rounded_ratio("null_count", "count(*)", 10)} AS null_count_percent,
        sum(hash(md5(value))::HUGEINT)::VARCHAR AS hash_agg
    FROM {cells_relation} GROUP BY key, column_name, ordinal_position, data_type)"""


def table_metrics_sql(table: str, places: int = 3, key: str = "0") -> str:
    """Compute metrics per ``key`` value and column for a non-empty table."""
    return cell_metrics_sql(cells(table, places, key), places)


def profile(
    table: str,
    path: str,
    run_id: str = "1",
    job: str = "",
    where: str = "",
    places: int = 3,
    clock: str = CHECKED_AT_SQL,
) -> str:
    """Build a subquery for the rows that a single profiler call writes to the store."""
    database, schema, name = path.split(".")
    job, escaped_filter = (text.replace("'", "''") for text in (job, where))
    return f"""(SELECT ({run_id})::BIGINT AS run_id,
        '{database}' AS table_database, '{schema}' AS table_schema, '{name}' AS table_name,
        m.column_name, m.ordinal_position, column_default, coalesce(is_nullable, 'YES') AS is_nullable, m.data_type,
        {REPORTED_METRICS}, 'YES' AS is_active,
        make_timestamp(epoch_us({clock}))::DATE AS update_date, {clock} AS update_ts, hash_agg,
        '{job}' AS job_name, '{escaped_filter}' AS table_filter, {places}::BIGINT AS float_precision
    FROM {table_metrics_sql(f"(SELECT * FROM {table} {where})", places)} m
    LEFT JOIN catalog_columns c ON c.column_name = m.column_name
        AND c.table_catalog = '{database}' AND c.table_schema = '{schema}' AND c.table_name = '{name}')"""


def union_all_sql(relations: Sequence[str]) -> str:
    """Combine ``relations`` into one UNION ALL subquery."""
    return (
        f"({' UNION ALL '.join(f'SELECT * FROM {relation}' for relation in relations)})"
    )
