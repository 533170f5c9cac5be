"""Compare a DataFrame with the result of a DuckDB reference query over the same tables."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

FINGERPRINT_COLUMNS = ("hash_agg", "qa_hash_agg", "prod_hash_agg")


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(
    df: DataFrame,
    sql: str,
    data_dir: str,
    open_fingerprints: bool = False,
    some_fields: bool = False,
) -> None:
    """Assert that ``df`` has the same schema and rows as the result of ``sql``, including duplicates.

    Doubles are compared to nine digits. With ``open_fingerprints``, fingerprint values are ignored and only
    the pass/fail result of their test is compared. With ``some_fields``, ``sql`` may have more columns than ``df``.
    """
    connection = connect(data_dir)
    connection.register("actual", df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")
    ignored_columns = FINGERPRINT_COLUMNS if open_fingerprints else ()
    actual_schema, expected_schema = (
        {
            name: dtype
            for name, dtype, *_ in connection.sql(f"DESCRIBE {table}").fetchall()
            if name not in ignored_columns
        }
        for table in ("actual", "expected")
    )
    assert list(actual_schema.items()) == [
        (name, expected_schema[name])
        for name in (actual_schema if some_fields else expected_schema)
    ]

    def normalize_column_sql(name: str) -> str:
        if actual_schema[name] == "DOUBLE":
            return f"printf('%.8e', round(\"{name}\", 9) + 0.0)"
        return (
            "hash_agg_test = ' '"
            if open_fingerprints and name == "hash_agg_test"
            else f'"{name}"'
        )

    select_list = ", ".join(map(normalize_column_sql, actual_schema))

    def find_extra_rows(left: str, right: str) -> list[dict]:
        rows = connection.sql(
            f"SELECT {select_list} FROM {left} EXCEPT ALL SELECT {select_list} FROM {right} LIMIT 3"
        )
        return rows.to_arrow_table().to_pylist()

    unexpected = find_extra_rows("actual", "expected")
    missing = find_extra_rows("expected", "actual")
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"
