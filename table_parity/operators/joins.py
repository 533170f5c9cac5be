"""Skew-resistant joins and sorts for data dominated by a hot key or a heavily duplicated row.

* ``join_lookup`` joins to a narrow table of known size, which is broadcast if it is small.
* ``join_aggregated`` is for rows without duplicates, whose hot keys adaptive query execution (AQE) can split.
* ``join_skewed`` is for rows that may have duplicates. AQE detects skew from shuffle bytes, so it misses both
  duplicates, which compress well, and keys with a large join fan-out. Keys are therefore counted up front.
* ``join_prefiltered`` is for wide rows of which few have a match. The rest are filtered out before the shuffle.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity import limits
from table_parity.functions.names import to_aliased_columns, quoted
from table_parity.runtime import checkpointed


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"right_key_{index}" for index, key in enumerate(keys)}
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(join_condition), how
    ).drop(*right_aliases.values())


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_row_count: int,
    how: str = "inner",
) -> DataFrame:
    """Join a large ``df`` to a narrow ``lookup_df`` with a precomputed ``lookup_row_count``.

    A small lookup is broadcast. A larger one is replicated once per salt, and ``df`` is salted
    by partition id, which spreads a hot key across as many tasks as there are salts.
    """
    if lookup_row_count <= limits.BROADCAST_ROWS:
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    salted_df = df.selectExpr("*", f"spark_partition_id() % {limits.SALTS} AS salt")
    replicated_df = lookup_df.selectExpr("*", _explode_salts(limits.SALTS, "salt"))
    return join_null_safe(salted_df, replicated_df, [*keys, "salt"], how).drop("salt")


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame aggregated by ``keys`` in a way that lets AQE split hot keys.

    AQE splits a skewed join only if both sides come directly from a shuffle. A plain join would
    reuse the aggregation's partitioning and leave a hot key in a single task. The null-safe
    join uses different shuffle keys, at the cost of one extra shuffle of the aggregated side.
    """
    return join_null_safe(df, aggregated_df, keys, how)


def join_prefiltered(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``df`` to a narrow, checkpointed ``lookup_df``, dropping most unmatched rows before the shuffle.

    The lookup is counted, and broadcast if it is small. Otherwise a fixed-size bitmap of its key hashes is
    broadcast instead and applied as a Bloom-style filter before the join.
    """
    if lookup_df.count() <= limits.BROADCAST_ROWS:
        return join_null_safe(df, F.broadcast(lookup_df), keys)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    word_index = f"pmod({key_hash} >> 6, {limits.SCREEN_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap_df = lookup_df.groupBy(*to_aliased_columns(screen_word=word_index)).agg(
        *to_aliased_columns(screen_bits=f"bit_or({bit_mask})")
    )
    filtered_df = df.join(
        F.broadcast(bitmap_df),
        F.expr(f"screen_word = {word_index} AND screen_bits & {bit_mask} <> 0"),
        "semi",
    )
    return join_null_safe(filtered_df, lookup_df, keys)


def join_skewed(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a salted inner or left join on ``keys``, limiting each task to about ``HOT_KEY_ROWS`` output rows per key.

    The keys of both sides are counted eagerly, in one job. Hot keys are salted in two dimensions: each side's rows
    are assigned their own salt round-robin and replicated across all salts of the other side.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    salt_counts_df = _hot_key_salt_counts(
        left.selectExpr(f"{key_hash} AS hot_key"),
        right.dropna(subset=list(keys)).selectExpr(key_hash),
    )
    n_hot_keys = salt_counts_df.count()
    if not n_hot_keys:
        return left.join(right, list(keys), how)
    salt_counts_df = checkpointed(salt_counts_df)

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = join_lookup(
            df.selectExpr("*", f"{key_hash} AS hot_key"),
            salt_counts_df,
            ["hot_key"],
            n_hot_keys,
            "left",
        )
        df = _with_round_robin_salt(df, f"coalesce({side}_salts, 1)", f"{side}_salt")
        df = df.selectExpr(
            "*",
            _explode_salts(f"coalesce({other_side}_salts, 1)", f"{other_side}_salt"),
        )
        df = df.withColumn(
            f"{side}_is_copied", F.expr(f"coalesce({other_side}_salts > 1, false)")
        ).drop(*salt_counts_df.columns)
        # An explicit partition count stops AQE from coalescing partitions with small input but large join output.
        return df.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *salted_keys
        )

    salted_keys = [*keys, "left_salt", "right_salt"]
    joined_df = salt_and_replicate(left, "left", "right").join(
        salt_and_replicate(right, "right", "left"), salted_keys, how
    )
    # A replicated left row always matches under some salt, so drop the replicas that found no match under theirs.
    joined_df = joined_df.filter("right_is_copied IS NOT NULL OR NOT left_is_copied")
    return joined_df.drop(
        "left_salt", "right_salt", "left_is_copied", "right_is_copied"
    )


def sort_with_tiebreaker(df: DataFrame, *keys: str) -> DataFrame:
    """Sort ``df`` by ``keys``, using a salt as tiebreaker so that even duplicate rows can span partitions."""
    return (
        _with_round_robin_salt(df, limits.SORT_TURNS, "turn")
        .orderBy(*keys, "turn")
        .drop("turn")
    )


def _hot_key_salt_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each side's salt count per ``hot_key``, balancing left and right rows per bucket where sizes allow."""
    max_rows = limits.HOT_KEY_ROWS
    tagged_df = left.selectExpr("*", "true AS is_left").union(
        right.selectExpr("*", "false")
    )
    key_counts_df = tagged_df.groupBy("hot_key").agg(
        *to_aliased_columns(
            l="count_if(is_left)", r="double(greatest(count_if(NOT is_left), 1))"
        )
    )
    return key_counts_df.filter(f"l * r > {max_rows}").selectExpr(
        "hot_key",
        f"ceil(r / greatest({math.sqrt(max_rows)}D, {max_rows} / l)) AS right_salts",
        f"ceil(l * r / right_salts / {max_rows}) AS left_salts",
    )


def _with_round_robin_salt(
    df: DataFrame, n_salts: int | str, salt_column: str
) -> DataFrame:
    """Assign ``n_salts`` salts round-robin within each partition, since duplicates often share a partition.

    Rows are sorted first so that the assignment is deterministic across task retries.
    """
    salt_expr = f"(monotonically_increasing_id() + spark_partition_id()) % {n_salts} AS {salt_column}"
    return df.sortWithinPartitions(F.xxhash64(*map(quoted, df.columns))).selectExpr(
        "*", salt_expr
    )


def _explode_salts(n_salts: int | str, salt_column: str) -> str:
    return f"explode(sequence(0, {n_salts} - 1)) AS {salt_column}"
