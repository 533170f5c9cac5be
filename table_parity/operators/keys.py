"""Key discovery: find the minimal column combinations that uniquely identify a row."""

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity import limits
from table_parity.functions.names import to_aliased_columns
from table_parity.operators.cells import Sheet
from table_parity.runtime import create_local_df
from table_parity.schemas import LONG_TYPE, TEXT, build_schema

CANDIDATE_KEYS_PER_PASS = 16
COUNTEREXAMPLES_PER_KEY = 16

# A set of candidate columns, identified by position.
ColumnSet = frozenset[int]


def minimal_unique_keys(df: DataFrame, candidate_columns: Iterable[str]) -> DataFrame:
    """Return every minimal subset of ``candidate_columns`` that uniquely identifies the distinct rows of ``df``.

    Rows are distinct if they differ in any candidate column, using null-safe equality. Testing every subset would
    cost one shuffle each, so the search is driven by counterexamples. Two distinct rows that agree on a candidate key
    rule it out, and any key must include a column outside their agree set. The minimal such sets are tried next.

    Most candidate keys are ruled out by a small sample on the driver. The rest are validated against the full table,
    which either confirms them or yields new counterexamples. The sample therefore affects only performance.
    """
    sheet = Sheet.of(df, names=candidate_columns)
    all_positions = frozenset(range(len(sheet.columns)))
    candidate_keys, confirmed_keys = {
        frozenset([position]) for position in all_positions
    }, set()
    sample_hashes = _collect_cell_hashes(sheet, sheet.rows.limit(limits.TRIAL_ROWS))
    while True:
        checked_keys = set(confirmed_keys)
        while unchecked_keys := candidate_keys - checked_keys:
            candidate_key = min(unchecked_keys, key=sorted)
            checked_keys.add(candidate_key)
            for agree_set in _find_agree_sets(sample_hashes, candidate_key):
                candidate_keys = _extend_candidate_keys(
                    candidate_keys, all_positions - agree_set
                )
        if not (
            keys_to_validate := sorted(candidate_keys - confirmed_keys, key=sorted)[
                :CANDIDATE_KEYS_PER_PASS
            ]
        ):
            break
        non_unique_keys, sample_hashes = _find_counterexamples(sheet, keys_to_validate)
        confirmed_keys |= set(keys_to_validate) - non_unique_keys
    sorted_keys = sorted((len(key), sorted(key)) for key in candidate_keys)
    rows = [
        (",".join(sheet.columns[position].name for position in key), size)
        for size, key in sorted_keys
    ]
    return create_local_df(
        df.sparkSession, rows, build_schema(key_columns=TEXT, n_columns=LONG_TYPE)
    )


def _hash_columns(sheet: Sheet, positions: Iterable[int], seed: int = 0) -> str:
    fields = [sheet.columns[position].field for position in sorted(positions)]
    return f"xxhash64({seed}, {', '.join(f'{field}, {field} IS NULL' for field in fields)})"


def _collect_cell_hashes(sheet: Sheet, sample_df: DataFrame) -> np.ndarray:
    """Collect the distinct rows of a bounded ``sample_df`` to the driver, as one hash per candidate column."""
    hash_table = sample_df.selectExpr(
        *[f"{_hash_columns(sheet, [n])} AS h{n}" for n in range(len(sheet.columns))]
    ).toArrow()
    return np.unique(
        np.column_stack([column.to_numpy() for column in hash_table.columns]), axis=0
    )


def _find_agree_sets(
    sample_hashes: np.ndarray, candidate_key: ColumnSet
) -> list[ColumnSet]:
    """Return the agree sets (columns with equal values) of row pairs that collide on ``candidate_key``, largest first."""
    positions = sorted(candidate_key)
    sample_hashes = sample_hashes[np.lexsort(sample_hashes[:, positions].T)]
    equals_previous = sample_hashes[1:] == sample_hashes[:-1]
    agree_masks = np.unique(
        equals_previous[equals_previous[:, positions].all(axis=1)], axis=0
    )
    return sorted(
        (frozenset(np.flatnonzero(mask).tolist()) for mask in agree_masks),
        key=len,
        reverse=True,
    )


def _find_counterexamples(
    sheet: Sheet, candidate_keys: Sequence[ColumnSet]
) -> tuple[set[ColumnSet], np.ndarray]:
    """Return the ``candidate_keys`` that are not unique in the full table, and a few counterexamples. Only hashes are shuffled."""
    row_hash_expr = _hash_columns(sheet, range(len(sheet.columns)))
    key_hash_exprs = ", ".join(
        f"{n}, {_hash_columns(sheet, key)}, {_hash_columns(sheet, key, 1)}"
        for n, key in enumerate(candidate_keys)
    )
    violations = (
        sheet.rows.selectExpr("*", f"{row_hash_expr} AS hashed")
        .selectExpr(
            "hashed",
            f"stack({len(candidate_keys)}, {key_hash_exprs}) AS (guess, high, low)",
        )
        .groupBy("guess", "high", "low")
        .agg(*to_aliased_columns(one="min(hashed)", other="max(hashed)"))
        .filter("one <> other")
        .groupBy("guess", F.pmod("low", F.lit(COUNTEREXAMPLES_PER_KEY)))
        .agg(*to_aliased_columns(pair="min(array(one, other))"))
        .collect()
    )
    hash_literals = ", ".join(
        f"{row_hash}L" for row in violations for row_hash in row.pair
    )
    counterexamples_df = sheet.rows.filter(
        f"{row_hash_expr} IN ({hash_literals})" if violations else "false"
    ).distinct()
    return {candidate_keys[row.guess] for row in violations}, _collect_cell_hashes(
        sheet, counterexamples_df
    )


def _extend_candidate_keys(
    candidate_keys: set[ColumnSet], difference_set: ColumnSet
) -> set[ColumnSet]:
    """Return the minimal sets that contain one of ``candidate_keys`` and at least one column of ``difference_set``."""
    retained_keys = {key for key in candidate_keys if key & difference_set}
    extended_keys = {
        key | {position}
        for key in candidate_keys - retained_keys
        for position in difference_set
    }
    return retained_keys | {
        key
        for key in extended_keys
        if not any(retained_key <= key for retained_key in retained_keys)
    }
