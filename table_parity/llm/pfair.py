"""Pfair scheduling (Baruah et al., 1996) of any number of lanes on one processor, using built-in Spark functions.

Block ``j`` of a lane with share ``w`` is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline, so after any ``t`` slots the
lane's block count differs from ``w * t`` by less than one.

The schedule is computed without iterating over the slots. Higher-priority blocks never wait for lower-priority ones, so
a running sum over their releases identifies the slots they leave idle, which go to the remaining blocks. This split
partitions blocks and slots into time segments, then bisects each segment until every block has one slot.
"""

import json
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.llm.cluster import get_shuffle_partitions
from table_parity.operators.joins import union_all

SEGMENTS_PER_PARTITION = 16


def pfair_schedule(lanes: DataFrame, n_slots: int) -> DataFrame:
    """Assign each ``slot`` below ``n_slots`` a ``lane`` and ``block``, with the block's ``release`` and ``deadline``.

    ``lanes`` must have an integer ``weight`` for each ``lane``. Deadline ties are broken by the lowest lane ID.
    """
    spark = lanes.sparkSession
    n_tasks = get_shuffle_partitions(lanes.sparkSession)
    lanes = lanes.filter("weight > 0")
    n_lanes, total_weight, min_weight = (
        n or 1
        for n in lanes.selectExpr("count(*)", "sum(weight)", "min(weight)").first()
    )
    # A segment must cover the longest possible wait, so that each block is due in its release segment or the next.
    segment_length = max(
        total_weight // min_weight + 2,
        n_slots // (SEGMENTS_PER_PARTITION * n_tasks) + 1,
    )
    blocks = _generate_blocks(lanes, total_weight, n_slots, segment_length)

    # Safe to collect: there are only a few segments per shuffle partition.
    release_counts = dict(blocks.groupBy("segment").count().collect())
    backlogs = accumulate(
        (
            release_counts[segment] - segment_length
            for segment in sorted(release_counts)
        ),
        initial=0,
    )
    backlog = F.from_json(F.lit(json.dumps(list(backlogs))), "array<long>")[
        F.col("segment")
    ]
    slots = spark.range(n_slots).selectExpr(
        "id AS time", f"id div {segment_length} AS segment"
    )
    events = union_all([blocks, slots]).withColumn("backlog", backlog)
    events = _split_by_urgency(
        events, "segment", f"deadline <= (segment + 1) * {segment_length}", "backlog"
    )
    events = events.withColumn("segment", F.expr("segment + later")).drop("backlog")

    rank_expr = "bigint(row_number() OVER (PARTITION BY segment ORDER BY deadline NULLS LAST, lane)) - 1"
    events = events.repartition(n_tasks, "segment").withColumns(
        {"rank": F.expr(rank_expr), "part": F.expr("0L")}
    )
    # At most ``segment_length + n_lanes`` blocks are due in one segment.
    for bit in reversed(range((segment_length + n_lanes).bit_length())):
        events = _split_by_urgency(events, "segment, part", f"getbit(rank, {bit}) = 0")
        events = events.withColumn("part", F.expr("2 * part + later"))
    assignments = events.groupBy("segment", "part").agg(
        F.expr("max(if(lane IS NULL, time, NULL)) AS slot"),
        F.expr("max(lane) AS lane"),
        F.expr("max(block) AS block"),
        F.expr("max(if(lane IS NULL, NULL, time)) AS release"),
        F.expr("max(deadline) AS deadline"),
    )
    return assignments.filter("slot IS NOT NULL").drop("segment", "part")


def deadline_expr(block_expr: str, total_weight: int) -> str:
    """Build the SQL expression for a block's exclusive deadline, given a lane share of ``weight / total_weight``."""
    return _mul_div_ceil(f"{block_expr} + 1", total_weight, "weight")


def _mul_div_ceil(value: str, factor: int | str, divisor: int | str) -> str:
    """Build the SQL expression for ``ceil(value * factor / divisor)``, exact even if the product exceeds 64 bits."""
    return f"(cast({value} AS decimal(19)) * {factor} + {divisor} - 1) div {divisor}"


def _generate_blocks(
    lanes: DataFrame, total_weight: int, n_slots: int, segment_length: int
) -> DataFrame:
    """Generate the blocks released before ``n_slots``, each with its release ``time`` and ``segment``."""
    segments = lanes.selectExpr(
        "lane",
        "weight",
        f"explode(sequence(0L, {n_slots // segment_length}L)) AS segment",
    )
    block_ranges = segments.repartition(
        get_shuffle_partitions(lanes.sparkSession), "segment", "lane"
    ).selectExpr(
        "*",
        f"{_mul_div_ceil(f'segment * {segment_length}', 'weight', total_weight)} AS start",
        f"{_mul_div_ceil(f'least((segment + 1) * {segment_length}, {n_slots})', 'weight', total_weight)} AS stop",
    )
    blocks = block_ranges.filter("start < stop").selectExpr(
        "*", "explode(sequence(start, stop - 1)) AS block"
    )
    return blocks.selectExpr(
        "segment",
        "lane",
        "block",
        f"cast(block AS decimal(19)) * {total_weight} div weight AS time",
        f"{deadline_expr('block', total_weight)} AS deadline",
    )


def _split_by_urgency(
    events: DataFrame, partition_keys: str, is_urgent_expr: str, backlog_expr: str = "0"
) -> DataFrame:
    """Add a ``later`` flag: 0 for the urgent blocks in each window partition and the slots they occupy, otherwise 1.

    An event is a block release, or a slot if its lane is null. ``backlog_expr`` is the number of urgent blocks pending
    at the start. A slot is idle if it takes the running balance of releases minus slots to a new minimum below zero.
    """
    window_prefix = f"PARTITION BY {partition_keys} ORDER BY time, lane NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND"
    balance_expr = f"{backlog_expr} + sum(if(lane IS NULL, -1, int({is_urgent_expr}))) OVER ({window_prefix} CURRENT ROW)"
    is_idle_expr = (
        f"balance < least(0, min(balance) OVER ({window_prefix} 1 PRECEDING))"
    )
    later_expr = f"int(if(lane IS NULL, {is_idle_expr}, NOT ({is_urgent_expr})))"
    return (
        events.withColumn("balance", F.expr(balance_expr))
        .withColumn("later", F.expr(later_expr))
        .drop("balance")
    )
