"""Compute exact medians without sorting a large column or holding it in one task.

Groups with at most ``limits.WINDOW_ROWS`` distinct values are ranked with a window. Larger groups
narrow a *bracket*, a range of codes known to contain the median. Each pass bins the values of
every unconverged bracket, aggregating map-side before the shuffle, and keeps the one or two bins
that contain the median ranks. Once a bracket is small enough, its values are counted individually
and it converges. Most columns take one or two passes and none more than a dozen.
Only columns with an unconverged bracket are rescanned. A precomputed histogram saves the first pass.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame

from table_parity import limits
from table_parity.functions.exact import METRIC_TYPE
from table_parity.functions.names import to_aliased_columns
from table_parity.operators.cells import Columns, Stack
from table_parity.operators.codes import is_in_metric_range, with_addends
from table_parity.operators.joins import join_lookup
from table_parity.operators.totals import with_mean_digits
from table_parity.runtime import checkpointed

# Returns the weighted, encoded cells for the given column ids.
CellsProvider = Callable[[Collection[int]], DataFrame]

IN_BOUNDS = "high BETWEEN min_high AND max_high AND low BETWEEN min_low AND max_low"

_BOUND_COLUMNS = ("min_high", "max_high", "min_low", "max_low")
_IS_CONVERGED = "min_high = max_high AND min_low = max_low"


def flag_median_rows(frequencies: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add an ``is_middle`` flag to the frequency table of small groups. Rows with a null code have zero weight."""
    weight = "IF(low IS NULL, 0, n)"
    window = f"PARTITION BY {', '.join(group_keys)} ORDER BY high, low ROWS BETWEEN"
    ranked = frequencies.selectExpr(
        "*",
        f"sum({weight}) OVER ({window} UNBOUNDED PRECEDING AND CURRENT ROW) AS through",
        f"sum({weight}) OVER ({window} UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
    )
    return ranked.selectExpr(
        "*", "through >= (total + 1) div 2 AND through - n <= total div 2 AS is_middle"
    )


def median_sums(columns: Columns) -> list[Column]:
    """Return aggregates that sum each addend over the two middle values. A single middle value is counted twice."""

    def sum_middle_values(addend: str) -> str:
        return f"CAST(min(IF(is_middle, {addend}, NULL)) AS decimal(20,0)) + max(IF(is_middle, {addend}, NULL))"

    return to_aliased_columns(
        **{
            f"middle_{name}": sum_middle_values(f"add_{name}")
            for name in is_in_metric_range(columns)
        }
    )


def with_median(totals: DataFrame, columns: Columns) -> DataFrame:
    """Add ``median_value``, computed from the ``median_sums``. It defaults to 0 when there are no numeric values."""
    medians = with_mean_digits(totals, "median", "middle", "2", columns)
    return medians.selectExpr(
        "*", f"CAST(coalesce(median, '0') AS {METRIC_TYPE}) AS median_value"
    )


def code_bounds(high: str = "high", low: str = "low") -> list[Column]:
    """Return aggregates for the min and max of the high and low halves of the codes."""
    return to_aliased_columns(
        min_high=f"min({high})",
        max_high=f"max({high})",
        min_low=f"min({low})",
        max_low=f"max({low})",
    )


def merged_bounds() -> list[Column]:
    """Return aggregates that merge partial ``code_bounds``."""
    return to_aliased_columns(
        min_high="min(min_high)",
        max_high="max(max_high)",
        min_low="min(min_low)",
        max_low="max(max_low)",
    )


def histogram_bin(origin: str) -> list[Column]:
    """Return a code's log-scale histogram bin. No bounds are needed, so histograms with the same ``origin`` can be merged.

    Bins preserve code order and widen with distance from the origin. A few thousand bins cover all codes.
    """

    def log_scale(distance: str) -> str:
        return f"bigint(signum({distance}) * log1p(abs({distance})) * {limits.HISTOGRAM_RESOLUTION})"

    return to_aliased_columns(
        high_bin=log_scale("double(high)"),
        low_bin=f"IF(high = 0, {log_scale(f'double(low) - {origin}')}, NULL)",
    )


def full_range_brackets(totals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one bracket per group, spanning all its numeric values.

    ``totals`` must have ``n_values``, ``n_distinct`` and the ``code_bounds`` per group. Groups without bounds are dropped.
    """
    return totals.filter("min_low IS NOT NULL").selectExpr(
        *group_keys,
        *_BOUND_COLUMNS,
        *_median_ranks("n_values"),
        "n_distinct AS candidates",
    )


def histogram_brackets(histograms: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge each group's ``histograms`` and return brackets for the one or two bins that contain its median.

    ``histograms`` must have ``n_values``, ``n_distinct`` and the ``code_bounds`` per group and ``histogram_bin``.
    """
    bins = (
        histograms.filter("n_values > 0")
        .repartition(*group_keys)
        .groupBy(*group_keys, "high_bin", "low_bin")
    )
    merged = bins.agg(
        *to_aliased_columns(n="sum(n_values)", n_codes="sum(n_distinct)"),
        *merged_bounds(),
    )
    ranked = merged.selectExpr(
        "*", *_median_ranks(f"sum(n) OVER (PARTITION BY {', '.join(group_keys)})")
    )
    return _bins_to_brackets(ranked, group_keys, group_keys, "n_codes")


def search_median(
    brackets: DataFrame, get_cells: CellsProvider, stack: Stack
) -> DataFrame:
    """Compute the ``median_sums`` of groups of any size by narrowing ``brackets``, which must be cheap to reread."""
    group_keys = stack.group
    while True:
        unconverged = brackets.filter(f"NOT ({_IS_CONVERGED})")
        n_unconverged, max_candidates, column_ids = unconverged.selectExpr(
            "count(*)", "max(candidates)", "collect_set(column_id)"
        ).first()
        if n_unconverged:
            candidate_cells = join_lookup(
                get_cells(column_ids),
                _with_bin_widths(unconverged),
                group_keys,
                n_unconverged,
            ).filter(IN_BOUNDS)
            brackets = brackets.filter(_IS_CONVERGED).unionByName(
                _find_median_bins(candidate_cells, group_keys)
            )
        if not n_unconverged or max_candidates <= limits.WINDOW_ROWS:
            median_rows = brackets.selectExpr(
                *group_keys, "min_high AS high", "min_low AS low", "true AS is_middle"
            )
            return (
                with_addends(median_rows, stack.columns)
                .groupBy(*group_keys)
                .agg(*median_sums(stack.columns))
            )
        brackets = checkpointed(brackets)


def _median_ranks(n_values: str) -> list[str]:
    return [
        f"({n_values} + 1) div 2 AS first_rank",
        f"{n_values} div 2 + 1 AS last_rank",
        "0L AS below",
    ]


def _with_bin_widths(brackets: DataFrame) -> DataFrame:
    """Add bin widths that split on ``high`` while it varies (a null width ignores ``low``), and then on ``low``."""

    def bin_width(half: str) -> str:
        return f"greatest(max_{half} div {limits.MEDIAN_BINS} - min_{half} div {limits.MEDIAN_BINS}, 1)"

    fits_in_window = f"candidates <= {limits.WINDOW_ROWS}"
    return brackets.selectExpr(
        "*",
        f"IF({fits_in_window}, 1, {bin_width('high')}) AS high_width",
        f"CASE WHEN {fits_in_window} THEN 1 WHEN min_high = max_high THEN {bin_width('low')} END AS low_width",
    )


def _find_median_bins(
    candidate_cells: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Bin the cells and return the bins that contain a median rank as new brackets."""
    bracket_keys = [*group_keys, "first_rank", "last_rank", "below"]
    bin_columns = to_aliased_columns(
        high_bin="high div high_width", low_bin="low div low_width"
    )
    bins = candidate_cells.groupBy(*bracket_keys, *bin_columns).agg(
        *to_aliased_columns(n="sum(n)"), *code_bounds()
    )
    return _bins_to_brackets(bins, group_keys, bracket_keys, "n")


def _bins_to_brackets(
    bins: DataFrame,
    group_keys: Sequence[str],
    bracket_keys: Sequence[str],
    n_codes: str,
) -> DataFrame:
    """Convert the ``bins`` that contain a median rank to brackets. A bin has at most ``n_codes`` distinct codes."""
    span = "IF(min_high = max_high, try_add(try_subtract(max_low, min_low), 1), NULL)"
    cumulative_window = f"PARTITION BY {', '.join(bracket_keys)} ORDER BY high_bin, low_bin ROWS UNBOUNDED PRECEDING"
    return (
        bins.selectExpr("*", f"below + sum(n) OVER ({cumulative_window}) AS through")
        .filter("through >= first_rank AND through - n < last_rank")
        .selectExpr(
            *group_keys,
            *_BOUND_COLUMNS,
            "greatest(first_rank, through - n + 1) AS first_rank",
            "least(last_rank, through) AS last_rank",
            "through - n AS below",
            f"least({n_codes}, {span}) AS candidates",
        )
    )
