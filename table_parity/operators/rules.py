"""Learn short rules that describe which rows differ between two tables.

A shallow decision tree is trained for each mismatch type, and all trees grow together, one level
per pass. Spark counts keys per open node and raw feature value, then evaluates every value to find
the range where mismatches are most concentrated and the categories that deviate most. Only those
few candidates per node and feature are collected to the driver, which selects the best split.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from table_parity.functions.names import to_aliased_columns, quoted
from table_parity.functions.text import as_text
from table_parity.operators.cells import Sheet, column_attribute
from table_parity.operators.columns import ProfiledColumn
from table_parity.operators.conditions import IS_NULL, Among, InRange, sql_literal
from table_parity.operators.differences import join_latest_rows
from table_parity.operators.pairs import cell_hash
from table_parity.operators.series import with_preceding_aggregates
from table_parity.runtime import checkpointed, create_local_df
from table_parity.schemas import LONG_TYPE, TEXT, build_schema

MAX_DEPTH = 4
HOLDOUT_FRACTION = 0.2

# Maximum number of categories in one split. Deeper splits can pick up the remaining ones.
MAX_RULE_CATEGORIES = 25

# Log-likelihood gain that a split must exceed after its complexity penalty.
MIN_GAIN = 6.0

# A leaf is reported when its mismatch rate is at least this multiple of the overall rate.
MIN_LIFT = 2.0

# Nodes covering less than this fraction of the mismatched keys are left to the catch-all rule.
MIN_RECALL = 0.02

# Key-level mismatch types (as opposed to column-level ones) and their SQL predicates.
KEY_ISSUES = {
    "only_qa": "prod_rows = 0",
    "only_prod": "qa_rows = 0",
    "count_differs": "qa_rows <> prod_rows AND least(qa_rows, prod_rows) > 0",
    "ambiguous": "issue = 'ambiguous'",
}

_ALL_KEYS = -1
_RULES_SCHEMA = build_schema(
    target=LONG_TYPE,
    branch=LONG_TYPE,
    column_name=TEXT,
    issue=TEXT,
    rule_rank=LONG_TYPE,
    rule=TEXT,
)


@dataclass(frozen=True)
class TreeNode:
    """A node in the decision tree for ``target``, with training counts for the keys that match ``conditions``."""

    target: int
    conditions: dict[str, InRange | Among]
    n_keys: int
    n_differing: int

    @property
    def rule(self) -> str:
        identifiers = {
            name: name if name.isascii() and name.isidentifier() else quoted(name)
            for name in self.conditions
        }
        return (
            " AND ".join(
                condition.text(identifiers[name])
                for name, condition in self.conditions.items()
            )
            or "true"
        )


# A candidate split: its gain, and the condition, key count and mismatch count of each child.
Split = tuple[float, list[tuple[InRange | Among, int, int]]]


def explain_mismatches(
    pair: Sheet, key: str, version: str, features: Sequence[str]
) -> DataFrame:
    """Learn rules over ``features`` that describe the mismatched keys of a ``pair_sheet``, per column and key issue.

    Keys are matched as in ``cell_differences``. Each ``rule`` is a SQL predicate that can be used as
    a table filter; ``true`` means no pattern was found. Unexplained mismatches fall under a final
    catch-all rule that negates the others. ``precision`` is the fraction of a rule's keys that are
    mismatched, and ``recall`` is the fraction of all mismatched keys that it covers. The ``holdout_``
    columns report the same metrics on the 20% of keys excluded from training.
    """
    targets = [(column.name, "changed") for column in pair.columns] + [
        (None, issue) for issue in KEY_ISSUES
    ]
    counts_df = checkpointed(
        _count_keys(pair, key, version, [pair.column(name) for name in features])
    )
    leaves_by_target = groupby(
        _grow_trees(counts_df.filter("NOT _held_out"), features),
        lambda leaf: leaf.target,
    )
    rules_by_target = {
        target: [leaf.rule for leaf in leaves] for target, leaves in leaves_by_target
    }
    rows = []
    for (target,) in (
        counts_df.select("_target")
        .distinct()
        .filter(f"_target <> {_ALL_KEYS}")
        .collect()
    ):
        rules = rules_by_target.get(target, [])
        catch_all_rule = (
            f"({' OR '.join(f'({rule})' for rule in rules)}) IS NOT TRUE"
            if rules
            else "true"
        )
        for rank, rule in enumerate([*rules, catch_all_rule], 1):
            rows.append((target, len(rows), *targets[target], rank, rule))
    rules = create_local_df(counts_df.sparkSession, rows, _RULES_SCHEMA)
    return _evaluate_rules(rules, counts_df, [row[-1] for row in rows]).filter(
        "n_differing > 0"
    )


def _count_keys(
    pair: Sheet, key: str, version: str, features: Sequence[ProfiledColumn]
) -> DataFrame:
    """Count keys as ``_n`` per combination of feature values, both overall and per ``_target``."""
    hash_exprs = [f"{cell_hash(column)} AS h{column.id}" for column in pair.columns]
    mismatch_conditions = [
        f"issue = 'changed' AND qa.h{column.id} <> prod.h{column.id}"
        for column in pair.columns
    ]
    target_exprs = ", ".join(
        f"IF({condition}, {target}, NULL)"
        for target, condition in enumerate([*mismatch_conditions, *KEY_ISSUES.values()])
    )
    keys_df = join_latest_rows(
        pair, key, version, [*hash_exprs, *(column.field for column in features)]
    ).selectExpr(
        *[
            f"IF(prod IS NULL, qa.{column.field}, prod.{column.field}) AS {quoted(column.name)}"
            for column in features
        ],
        f"xxhash64(key) / {2.0**64} + 0.5 < {HOLDOUT_FRACTION} AS _held_out",
        f"explode(array({_ALL_KEYS}, {target_exprs})) AS _target",
    )
    return (
        keys_df.filter("_target IS NOT NULL")
        .groupBy(*map(quoted, keys_df.columns))
        .agg(*to_aliased_columns(_n="count(*)"))
    )


def _is_ordered(column: ProfiledColumn) -> bool:
    return column.is_numeric or column.family in (
        "DATE",
        "TIMESTAMP_LTZ",
        "TIMESTAMP_NTZ",
    )


def _assign_to_nodes(counts_df: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Explode each row into one row per matching rule, with the rule's index in ``_branch``."""
    match_exprs = ", ".join(
        f"IF({rule}, {index}, NULL)" for index, rule in enumerate(rules)
    )
    return counts_df.selectExpr(
        "*", f"explode(array({match_exprs})) AS _branch"
    ).filter("_branch IS NOT NULL")


def _grow_trees(counts_df: DataFrame, features: Sequence[str]) -> list[TreeNode]:
    """Grow one tree per target and return the reportable leaves, sorted by target and descending mismatch count."""
    totals = dict(counts_df.groupBy("_target").sum("_n").collect())
    frontier = [
        TreeNode(target, {}, totals[_ALL_KEYS], n)
        for target, n in totals.items()
        if target != _ALL_KEYS
    ]
    leaves = []
    for _ in range(MAX_DEPTH):
        if not frontier:
            break
        parents = zip(
            frontier, _collect_split_candidates(counts_df, frontier, features)
        )
        frontier = []
        for parent, candidates in parents:
            children = _split_node(parent, candidates)
            if not children:
                leaves.append(parent)
            for child in children:
                if child.n_differing > max(MIN_RECALL * totals[child.target], 1):
                    (leaves if child.n_differing == child.n_keys else frontier).append(
                        child
                    )

    def has_sufficient_lift(leaf: TreeNode) -> bool:
        base_rate = totals[leaf.target] / totals[_ALL_KEYS]
        return bool(leaf.conditions) and leaf.n_differing / leaf.n_keys >= min(
            MIN_LIFT * base_rate, (1 + base_rate) / 2
        )

    return sorted(
        filter(has_sufficient_lift, leaves + frontier),
        key=lambda leaf: (leaf.target, -leaf.n_differing, leaf.rule),
    )


def _collect_split_candidates(
    counts_df: DataFrame, nodes: Sequence[TreeNode], features: Sequence[str]
) -> list[list[tuple]]:
    """For each node, pair every feature with its rows from ``_find_cut_points`` or ``_find_outlier_categories``."""
    rules = [
        f"_target IN ({_ALL_KEYS}, {node.target}) AND {node.rule}" for node in nodes
    ]
    keys = {name: F.col(f"_{name}") for name in ("branch", "target", "n")}
    sheet = Sheet.of(_assign_to_nodes(counts_df, rules), names=features, keys=keys)
    count_aggs = to_aliased_columns(
        n=f"sum(IF(target = {_ALL_KEYS}, n, 0))",
        hits=f"sum(IF(target = {_ALL_KEYS}, 0, n))",
    )
    mismatch_rates = ", ".join(f"{node.n_differing / node.n_keys}D" for node in nodes)
    values_df = checkpointed(
        sheet.cells().groupBy("branch", "column_id", *sheet.slots).agg(*count_aggs)
    )
    values_df = values_df.selectExpr(
        "*",
        f"{sheet.from_slots(as_text)} AS value",
        f"get(array({mismatch_rates}), branch) AS rate",
    )
    is_ordered = F.expr(column_attribute(sheet.columns, _is_ordered))
    cut_points_df = _find_cut_points(
        values_df.filter(is_ordered),
        list(sheet.slots),
        max(node.n_keys for node in nodes),
    )
    candidates = defaultdict(list)
    for row in [
        *cut_points_df.collect(),
        *_find_outlier_categories(values_df.filter(~is_ordered)).collect(),
    ]:
        candidates[row.branch, row.column_id].append(row)
    return [
        [(column, candidates[index, column.id]) for column in sheet.columns]
        for index in range(len(nodes))
    ]


def _find_cut_points(
    values_df: DataFrame, slots: Sequence[str], max_series_length: int
) -> DataFrame:
    """Return one row per node and ordered feature, with two ``cuts`` bounding the most mismatch-dense or -sparse range.

    The cuts are the values where the cumulative mismatch count is furthest below and above that expected at the node's rate.
    """
    non_null_df = values_df.filter(" OR ".join(f"{slot} IS NOT NULL" for slot in slots))
    running_sums = {"n_below": ("sum", "n"), "hits_below": ("sum", "hits")}
    cut_struct = "struct(n_below AS n, hits_below AS hits, value)"
    residual = "(hits_below - rate * n_below)"
    cut_exprs = ", ".join(
        f"min_by({cut_struct}, struct({sign}{residual}, n_below)) FILTER (WHERE n_below > 0)"
        for sign in "+-"
    )
    agg_exprs = to_aliased_columns(
        n_values="count(*)",
        n="sum(n)",
        hits="sum(hits)",
        cuts=f"array_compact(array({cut_exprs}))",
    )
    group_keys = ["branch", "column_id"]
    return (
        with_preceding_aggregates(
            non_null_df, group_keys, slots, running_sums, max_series_length
        )
        .groupBy(group_keys)
        .agg(*agg_exprs)
    )


def _find_outlier_categories(values_df: DataFrame) -> DataFrame:
    """Return the categories with the largest positive and negative standardized residuals per node and feature."""
    window_spec = "PARTITION BY branch, column_id, hits > rate * n ORDER BY abs(hits - rate * n) / sqrt(n) DESC, value"
    # Spark applies the top-k limit within each task before shuffling for this window.
    top_categories_df = values_df.selectExpr(
        "*", f"row_number() OVER ({window_spec}) AS place"
    ).filter(f"place <= {MAX_RULE_CATEGORIES}")
    cardinality_df = values_df.groupBy("branch", "column_id").agg(
        *to_aliased_columns(n_values="count(*)")
    )
    return top_categories_df.join(cardinality_df, ["branch", "column_id"]).select(
        "branch", "column_id", "value", "n", "hits", "n_values"
    )


def _split_node(
    parent: TreeNode, candidates: list[tuple[ProfiledColumn, list[Row]]]
) -> list[TreeNode]:
    """Return the children of the best split of ``parent``, or an empty list if no split exceeds ``MIN_GAIN``."""
    best_gain, children = MIN_GAIN, []
    for column, rows in candidates:
        for gain, parts in (_range_splits if _is_ordered(column) else _category_splits)(
            parent, column, rows
        ):
            if gain > best_gain:
                best_gain = gain
                children = [
                    TreeNode(
                        parent.target,
                        parent.conditions | {column.name: condition},
                        *counts,
                    )
                    for condition, *counts in parts
                ]
    return children


def _range_splits(
    parent: TreeNode, column: ProfiledColumn, rows: list[Row]
) -> Iterator[Split]:
    """Yield range splits at zero, one or both cut points. Nulls always go to a separate child."""
    for row in rows:
        parent_range = parent.conditions.get(column.name, InRange())
        cuts = sorted(set(row.cuts))
        for selected_cuts in ([], cuts[:1], cuts[1:], cuts):
            inner_bounds = [
                (cut.n, cut.hits, sql_literal(cut.value, column))
                for cut in selected_cuts
            ]
            intervals = pairwise(
                [
                    (0, 0, parent_range.start),
                    *inner_bounds,
                    (row.n, row.hits, parent_range.end),
                ]
            )
            parts = [
                (InRange(low[2], high[2]), high[0] - low[0], high[1] - low[1])
                for low, high in intervals
            ]
            parts.append(
                (IS_NULL, parent.n_keys - row.n, parent.n_differing - row.hits)
            )
            yield _split_gain(parent, parts) - len(selected_cuts) * math.log(
                row.n_values
            ), parts


def _category_splits(
    parent: TreeNode, column: ProfiledColumn, rows: list[Row]
) -> Iterator[Split]:
    """Yield splits of the categories with the highest or lowest mismatch rates vs. the rest, penalized per category."""
    parent_condition = parent.conditions.get(column.name, Among())
    rows_by_rate = sorted(rows, key=lambda row: (-row.hits / row.n, row.value or ""))
    for ranked_rows in (rows_by_rate, rows_by_rate[::-1]):
        for selected_rows in accumulate(
            [row] for row in ranked_rows[:MAX_RULE_CATEGORIES]
        ):
            categories = frozenset(
                sql_literal(row.value, column) for row in selected_rows
            )
            n_keys = sum(row.n for row in selected_rows)
            n_differing = sum(row.hits for row in selected_rows)
            complement = (
                parent_condition.without(categories),
                parent.n_keys - n_keys,
                parent.n_differing - n_differing,
            )
            parts = [
                (Among(categories, negated=False), n_keys, n_differing),
                complement,
            ]
            n_values = selected_rows[0].n_values
            yield _split_gain(parent, parts) - math.log(
                n_values * math.comb(n_values, len(categories)) * len(categories)
            ), parts


def _split_gain(parent: TreeNode, parts: Sequence[tuple]) -> float:
    """Return the log-likelihood gain from fitting a separate mismatch rate to each child of ``parent``."""

    def log_likelihood(n_keys: int, n_differing: int) -> float:
        return sum(
            count * math.log(count / n_keys)
            for count in (n_differing, n_keys - n_differing)
            if count
        )

    return sum(
        log_likelihood(n_keys, n_differing) for _, n_keys, n_differing in parts
    ) - log_likelihood(parent.n_keys, parent.n_differing)


def _evaluate_rules(
    rules_df: DataFrame, counts_df: DataFrame, conditions: Sequence[str]
) -> DataFrame:
    """Compute key counts, precision and recall for each rule by applying its SQL predicate."""
    match_all_index = len(conditions)
    assigned_df = _assign_to_nodes(counts_df, [*conditions, "true"])
    coverage_df = assigned_df.groupBy("_branch", "_target", "_held_out").agg(
        *to_aliased_columns(n="sum(_n)")
    )
    stack_args = f"'keys', branch, {_ALL_KEYS}L, 'hits', branch, target, 'differing', {match_all_index}L, target"
    rule_roles_df = rules_df.selectExpr(
        "*", f"stack(3, {stack_args}) AS (role, _branch, _target)"
    )

    def sum_role(role: str, condition: str = "true") -> str:
        return f"sum(IF(role = '{role}' AND {condition}, n, 0))"

    metrics = to_aliased_columns(
        n_keys=sum_role("keys"),
        n_differing=sum_role("hits"),
        precision=f"try_divide({sum_role('hits')}, {sum_role('keys')})",
        recall=f"try_divide({sum_role('hits')}, {sum_role('differing')})",
        holdout_precision=f"try_divide({sum_role('hits', '_held_out')}, {sum_role('keys', '_held_out')})",
        holdout_recall=f"try_divide({sum_role('hits', '_held_out')}, {sum_role('differing', '_held_out')})",
    )
    group_keys = ["column_name", "issue", "rule_rank", "rule"]
    return (
        rule_roles_df.join(coverage_df, ["_branch", "_target"])
        .groupBy(group_keys)
        .agg(*metrics)
        .orderBy(group_keys)
    )
