"""Interleave a corpus so that every contiguous range contains the sources in their target proportions.

Each source is shuffled and split into blocks. The output is a sequence of one-block slots, which ``pfair`` assigns to
the sources. Weights and schedule stay in Spark regardless of the number of sources. Uses only built-in Spark functions.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_parity.llm import limits
from table_parity.llm.cluster import get_shuffle_partitions, materialize_to_scratch
from table_parity.llm.pfair import deadline_expr, pfair_schedule

BLOCK_DOCS = 16
BUCKETS_PER_PARTITION = 16
PLACEMENT_COLUMNS = (
    "position",
    "slot",
    "block",
    "release",
    "deadline",
    "epoch",
    "target_share",
)

# Temperature weight of a single-row source. At this scale, integer rounding changes a share by at most one millionth.
WEIGHT_SCALE = 1_000_000

Weights = DataFrame | Mapping[str | None, int]


def compute_temperature_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Return an integer ``weight`` per ``source``, proportional to its row count raised to ``exponent``.

    An exponent below 1 upweights small sources. Rows with a null source are treated as one source.
    """
    weight = F.round(F.pow("count", F.lit(exponent)) * WEIGHT_SCALE).cast("long")
    return docs.groupBy("source").count().select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_docs: int = BLOCK_DOCS,
    repeat: bool = True,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` with their zero-based, contiguous ``position`` in the mix.

    ``weights`` holds an integer per ``source``, as a mapping or a DataFrame like that of
    ``compute_temperature_weights``. Null and unlisted sources share the weight under None, and are dropped if there is
    none. Sources with weight 0 are also dropped. The share of an empty source is redistributed among the others.

    With ``repeat``, the mix continues until every row has been used, and an exhausted source starts its next ``epoch``.
    Otherwise it ends when the first source is exhausted. Each row also gets its ``slot``, its ``block`` index within
    the source, that block's ``release`` and ``deadline``, and the ``target_share``. Existing columns with these names
    are overwritten.

    Rows are shuffled by a hash of ``seed``, ``doc_id`` and ``text``. Each row counts as one document, even if it is
    duplicated, empty, long or contains nulls. Deadline ties are broken by source name in ascending order.
    """
    docs = docs.drop(*PLACEMENT_COLUMNS)
    field_aliases = [f"field_{i}" for i in range(len(docs.columns))]
    rows = docs.select(
        "*", F.col("source").cast("string"), F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    source_lanes = _assign_lanes(docs.sparkSession, weights)
    rows = rows.toDF(*field_aliases, "source", "draw").join(
        _broadcast_if_small(source_lanes.drop("weight")), "source", "left"
    )
    rows = rows.selectExpr(*field_aliases, "coalesce(lane, 0) AS lane", "draw")
    lane_counts = rows.groupBy("lane").agg(F.count("*").alias("n_rows"))
    lanes = materialize_to_scratch(
        lane_counts.join(source_lanes.filter("weight > 0").drop("source"), "lane"),
        "lanes",
    )
    total_weight, n_rows = (
        n or 1 for n in lanes.groupBy().sum("weight", "n_rows").first()
    )

    schedule = _build_schedule(lanes, total_weight, block_docs, repeat)
    quotas = (
        schedule.groupBy("lane")
        .agg((F.count("*") * block_docs).alias("quota"))
        .join(lanes, "lane")
    )
    sampled_rows = (
        _number_rows_per_lane(rows, lanes, n_rows)
        .join(_broadcast_if_small(materialize_to_scratch(quotas, "quotas")), "lane")
        .filter("number < quota")
    )
    sampled_rows = sampled_rows.selectExpr(
        "*", "explode(sequence(number, quota - 1, n_rows)) AS turn"
    )
    block_rows = sampled_rows.withColumn("block", F.expr(f"turn div {block_docs}"))
    scheduled_rows = block_rows.join(
        _broadcast_if_small(schedule), ["lane", "block"]
    ).selectExpr(
        *field_aliases,
        f"slot * {block_docs} + turn % {block_docs} AS position",
        "slot",
        "block",
        "release",
        "deadline",
        "turn div n_rows AS epoch",
        f"weight / {total_weight} AS target_share",
    )
    return scheduled_rows.toDF(*docs.columns, *PLACEMENT_COLUMNS)


def _assign_lanes(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate ``weights`` and assign each ``source`` a ``lane`` ID: 0 for null, otherwise increasing in name order."""
    if isinstance(weights, Mapping):
        weights_json = json.dumps(
            [
                {"source": source, "weight": str(weight)}
                for source, weight in weights.items()
            ]
        )
        weights_array = F.from_json(
            F.lit(weights_json),
            "array<struct<source: string, weight: decimal(38, 18)>>",
        )
        weights = spark.range(1, numPartitions=1).select(F.inline(weights_array))
    sorted_weights = weights.selectExpr("string(source) AS source", "weight").orderBy(
        "source"
    )
    source_lanes = materialize_to_scratch(
        sorted_weights.selectExpr(
            "*", "nvl2(source, monotonically_increasing_id() + 1, 0) AS lane"
        ),
        "weights",
    )
    if not source_lanes.filter(
        "weight IS NULL OR weight < 0 OR weight != floor(weight)"
    ).isEmpty():
        raise ValueError(
            "Weights must be whole numbers of at least 0, such as 70, 25 and 5"
        )
    if not source_lanes.groupBy("source").count().filter("count > 1").isEmpty():
        raise ValueError("A source must have only one weight")
    return source_lanes.withColumn("weight", F.col("weight").cast("long"))


def _build_schedule(
    lanes: DataFrame, total_weight: int, block_docs: int, repeat: bool
) -> DataFrame:
    """Schedule slots through the last block with an unused row or, without ``repeat``, up to the first unfilled one."""
    final_block_expr = f"(n_rows - {int(repeat)}) div {block_docs}"
    horizon = lanes.selectExpr(
        f"{'max' if repeat else 'min'}({deadline_expr(final_block_expr, total_weight)})"
    ).first()[0]
    schedule = materialize_to_scratch(pfair_schedule(lanes, horizon or 0), "schedule")
    final_blocks = schedule.join(
        lanes.selectExpr("lane", f"{final_block_expr} AS block"), ["lane", "block"]
    )
    n_slots = final_blocks.selectExpr(
        "max(slot) + 1" if repeat else "min(slot)"
    ).first()[0]
    return schedule.filter(F.col("slot") < (n_slots or 0))


def _number_rows_per_lane(rows: DataFrame, lanes: DataFrame, n_rows: int) -> DataFrame:
    """Number ``rows`` from 0 per lane. Lanes are bucketed in proportion to size and each bucket sorted separately."""
    buckets_per_row = (
        BUCKETS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession) / n_rows
    )
    buckets_per_lane = _broadcast_if_small(
        lanes.select("lane", F.ceil(F.col("n_rows") * buckets_per_row).alias("n"))
    )
    bucketed_rows = rows.join(buckets_per_lane, "lane").withColumn(
        "bucket", F.expr(f"int(((draw >> 32) + {2**31}) * n >> 32)")
    )
    offset_expr = "sum(count) OVER (PARTITION BY lane ORDER BY bucket) - count AS start"
    bucket_offsets = materialize_to_scratch(
        bucketed_rows.groupBy("lane", "bucket")
        .count()
        .selectExpr("lane", "bucket", offset_expr),
        "bucket-starts",
    )
    row_number_expr = "start + row_number() OVER (PARTITION BY lane, bucket ORDER BY draw) - 1 AS number"
    return bucketed_rows.join(
        _broadcast_if_small(bucket_offsets), ["lane", "bucket"]
    ).selectExpr(*rows.columns, row_number_expr)


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Expects a narrow, materialized table."""
    return F.broadcast(df) if df.count() <= limits.BROADCAST_ROWS else df
