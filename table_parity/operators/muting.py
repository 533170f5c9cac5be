"""Mute columns that are expected to differ, and suggest columns that users are likely to mute."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_parity.functions.names import to_aliased_columns
from table_parity.operators.compare import prod_profiles, qa_profiles, side_rule
from table_parity.operators.joins import join_aggregated
from table_parity.runtime import checkpointed

# Feature groupings whose mute rates are combined into a score, from broadest to most specific.
HIERARCHY_LEVELS = (
    ("data_type", "outcome"),
    ("name", "outcome"),
    ("table_schema", "table_name", "name"),
)

# A group needs about this many examples before its own rate outweighs the prior from the broader level.
PRIOR_WEIGHT = 5

_FEATURES = list(
    dict.fromkeys(feature for level in HIERARCHY_LEVELS for feature in level)
)


def should_mute(column_names: Iterable[str], is_qa: Column | None = None) -> Column:
    """Return a condition matching QA profile rows for ``column_names`` (case-insensitive) where ``is_active`` is not 'NO'."""
    name_matches = F.upper("column_name").isin([name.upper() for name in column_names])
    return side_rule(is_qa) & name_matches & F.expr("is_active IS DISTINCT FROM 'NO'")


def suggest_muted_columns(
    profiles: DataFrame, score_condition: Column, is_qa: Column | None = None
) -> DataFrame:
    """Estimate the probability that users would mute each completed QA column matching ``score_condition``.

    The model is trained on all other completed QA columns and uses hierarchical smoothing. It starts
    from the mute rate for the column's data type and fingerprint comparison outcome, then refines it by
    column name and finally by the column's own history in its table. Fitting only requires counts, so
    it scales like any aggregation and is deterministic.
    """
    examples = checkpointed(_build_examples(profiles, score_condition, is_qa))
    training_aggregates = to_aliased_columns(
        seen="count_if(NOT scored)", muted="count_if(is_muted AND NOT scored)"
    )
    feature_counts = examples.groupBy(_FEATURES).agg(*training_aggregates)
    n_seen, n_muted = examples.agg(*training_aggregates).first()
    scores = feature_counts.select(
        *_FEATURES, F.lit(n_muted / n_seen if n_seen else 0.5).alias("mute_score")
    )
    for level in HIERARCHY_LEVELS:
        level_counts = feature_counts.groupBy(*level).agg(
            *to_aliased_columns(seen="sum(seen)", muted="sum(muted)")
        )
        smoothed_score = f"(muted + {PRIOR_WEIGHT} * mute_score) / (seen + {PRIOR_WEIGHT}) AS mute_score"
        scores = join_aggregated(scores, level_counts, level).selectExpr(
            *_FEATURES, smoothed_score
        )
    predictions = join_aggregated(examples.filter("scored"), scores, _FEATURES)
    return predictions.select(
        "run_id", "table_schema", "table_name", "column_name", "is_muted", "mute_score"
    )


def _build_examples(
    profiles: DataFrame, score_condition: Column, is_qa: Column | None
) -> DataFrame:
    qa = (
        qa_profiles(profiles, is_qa)
        .filter("update_ts IS NOT NULL")
        .select(
            *(
                "run_id",
                "table_database",
                "table_schema",
                "table_name",
                "column_name",
                "data_type",
                "hash_agg",
            ),
            *to_aliased_columns(
                name="upper(column_name)", is_muted="is_active IS DISTINCT FROM 'YES'"
            ),
            score_condition.eqNullSafe(True).alias("scored"),
        )
    )
    prod_hashes = (
        prod_profiles(profiles, is_qa)
        .groupBy("run_id", *to_aliased_columns(name="upper(column_name)"))
        .agg(
            *to_aliased_columns(
                first_hash="min(xxhash64(hash_agg))",
                last_hash="max(xxhash64(hash_agg))",
            )
        )
    )
    outcome = """CASE WHEN first_hash IS NULL THEN 'unpartnered'
                      WHEN xxhash64(hash_agg) IN (first_hash, last_hash) THEN 'equal' ELSE 'different' END"""
    return join_aggregated(
        qa.distinct(), prod_hashes, ["run_id", "name"], "left"
    ).selectExpr("*", f"{outcome} AS outcome")
