"""Example jobs for a freight carrier's data warehouse migration.

Each job takes ``(spark, data_dir)`` and returns a DataFrame, where ``data_dir`` holds one Parquet
dataset per table. The jobs demonstrate the library and only supply its arguments. Each module has
a ``<module>_sql`` counterpart that computes the same results in DuckDB SQL as an independent check.
"""
