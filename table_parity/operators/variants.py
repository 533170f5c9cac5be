"""Compare JSON columns by parsed value rather than by raw text."""

from pyspark.sql import DataFrame

from table_parity.functions.json_values import (
    may_lose_precision,
    parse_strict_json,
    normalize_json_numbers,
)
from table_parity.functions.names import to_aliased_columns, quoted
from table_parity.operators.pairs import side_counts


def with_canonical_json(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the canonical form of ``json_col``, or null for invalid JSON.

    Key order, whitespace, escapes and number formatting are normalized. Objects with duplicate
    keys are treated as invalid.
    """
    json_col = quoted(json_col)
    normalized_expr = f"IF({may_lose_precision(json_col)}, {normalize_json_numbers(json_col)}, {json_col}) AS json_plain"
    parsed_df = df.selectExpr("*", normalized_expr).selectExpr(
        "*", *parse_strict_json("json_plain", "json_value")
    )
    return parsed_df.selectExpr(
        *map(quoted, df.columns), f"to_json(json_value) AS {quoted(output_col)}"
    )


def compare_json_column(
    qa_df: DataFrame, prod_df: DataFrame, column: str, by: str
) -> DataFrame:
    """Count each side's null, invalid and distinct JSON values per ``by`` group, and flag whether the sides match."""
    qa_json_df, prod_json_df = (
        df.selectExpr(
            f"{is_qa} AS is_qa",
            f"{quoted(by)} AS key",
            f"{_json_text(df, column)} AS text",
        )
        for df, is_qa in ((qa_df, True), (prod_df, False))
    )
    # Parsing costs far more than a shuffle, so aggregate duplicate strings first and parse each once.
    text_counts_df = (
        qa_json_df.union(prod_json_df).groupBy("key", "text").agg(*side_counts("n"))
    )
    # Group canonical values by a 128-bit digest, as the profiler does for text.
    value_counts_df = (
        with_canonical_json(text_counts_df, "text", "value")
        .selectExpr(
            "qa_n",
            "prod_n",
            "key",
            "text IS NULL AS missing",
            "value IS NOT NULL AS valid",
            "xxhash64(octet_length(value), value) AS high",
            "xxhash64(value) AS low",
        )
        .groupBy("key", "missing", "valid", "high", "low")
        .agg(*to_aliased_columns(qa_n="sum(qa_n)", prod_n="sum(prod_n)"))
    )
    aggregates = to_aliased_columns(
        qa_nulls="sum(IF(missing, qa_n, 0))",
        prod_nulls="sum(IF(missing, prod_n, 0))",
        qa_invalid="sum(IF(missing OR valid, 0, qa_n))",
        prod_invalid="sum(IF(missing OR valid, 0, prod_n))",
        qa_distinct="count_if(valid AND qa_n > 0)",
        prod_distinct="count_if(valid AND prod_n > 0)",
        values_match="bool_and(qa_n = prod_n)",
    )
    return value_counts_df.groupBy("key").agg(*aggregates).withColumnRenamed("key", by)


def _json_text(df: DataFrame, column: str) -> str:
    is_variant = df.selectExpr(quoted(column)).dtypes[0][1] == "variant"
    return f"to_json({quoted(column)})" if is_variant else quoted(column)
