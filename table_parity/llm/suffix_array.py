"""Suffix array and longest-common-prefix (LCP) interval construction using only DataFrame operations.

Prefix doubling sorts the suffixes by their first 1, 2, 4, ... symbols. Suffixes that are still tied form a bucket,
a range of the suffix array, and their rank is the start of that range. A suffix in a singleton bucket has its final
rank and is dropped from later passes, so passes shrink quickly and stop once the prefix exceeds the longest repeat.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.llm import limits
from table_parity.llm.cluster import Scratch, get_shuffle_partitions
from table_parity.operators.joins import join_aggregated, union_all


class SuffixArray:
    """Suffix array over ``symbols``, which has a position (``place``) and a ``symbol`` for each sequence element.

    Positions must be consecutive within a sequence, and each sequence must end in a unique sentinel symbol. To guard
    against skew, a bucket is sorted in a single task only after a count shows that none exceeds the per-task limit.
    """

    def __init__(self, symbols: DataFrame, scratch: Scratch):
        self._scratch = scratch
        n_symbols = symbols.count()
        self._task_share = max(
            limits.SMALL_GROUP,
            n_symbols // get_shuffle_partitions(symbols.sparkSession),
        )
        self._block_size = math.isqrt(n_symbols) + 1
        self._n_files = n_symbols // limits.SMALL_BUCKET_RECORDS + 1
        # For each level k: the ranks by the first 2**k symbols, and the size of the largest bucket.
        self._levels: list[DataFrame] = []
        self._largest: list[int] = []
        self._add_level(
            symbols.selectExpr(
                "place", "0L AS parent", "symbol AS next_rank", "0 AS next_size"
            ),
            n_symbols,
        )
        while self._largest[-1] > 1:
            ranks = self._levels[-1]
            prefix_length = 1 << (len(self._levels) - 1)
            next_ranks = ranks.selectExpr(
                f"place - {prefix_length} AS place",
                "rank AS next_rank",
                "size AS next_size",
            )
            tied = ranks.filter("size > 1").selectExpr("place", "rank AS parent")
            self._add_level(tied.join(next_ranks, "place"), self._largest[-1])

    def order(self) -> DataFrame:
        """Return the ``rank`` (suffix array index) of the suffix at each ``place``."""
        return (
            union_all(self._levels)
            .filter("size = 1")
            .select("rank", "place")
            .distinct()
        )

    def lcp_intervals(self) -> DataFrame:
        """Return the maximal suffix array ranges whose suffixes share a prefix, with one row per child range.

        An interval starts at rank ``parent`` and its suffixes share ``lcp`` symbols. A child starts at ``rank``, and
        ``first`` is its minimum position. A bucket split by a doubling step is an interval whose children share fewer
        than twice as many symbols. Intermediate intervals are found by binary search over the lower levels.
        """
        children = self._split_buckets(0).limit(0)
        for level in reversed(range(len(self._levels) - 1)):
            children = self._deepened(children, level).union(
                self._split_buckets(level + 1)
            )
        return self._table(children)

    def previous_repeats(self) -> DataFrame:
        """Return the ``length`` of the longest substring at each ``place`` that also starts at an earlier position.

        ``source`` is its first occurrence, taken from the deepest interval that contains an earlier suffix.
        """
        children = self.lcp_intervals()
        intervals = children.groupBy("parent", "lcp").agg(
            F.min("first").alias("source")
        )
        repeats = join_aggregated(children, intervals, ["parent", "lcp"]).filter(
            "first > source"
        )
        return repeats.selectExpr("first AS place", "lcp AS length", "source")

    def _table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, coalesced to a file count sized for its upper bound of about one row per symbol."""
        return self._scratch.table(df.coalesce(self._n_files))

    def _add_level(self, tied: DataFrame, max_bucket_size: int) -> None:
        """Split each bucket by ``next_rank``. A fully ranked suffix is retained only while a tied one references it."""
        ranked = (
            _rank_within_buckets(tied)
            if max_bucket_size <= self._task_share
            else _rank_in_blocks(tied, self._block_size)
        )
        stacked = ranked.selectExpr(f"""stack(2,
                    place, rank, size, if(place = first AND size < parent_size, parent, NULL), true,
                    place + {(1 << len(self._levels)) // 2}, next_rank, 1L, NULL, next_size = 1
                ) AS (place, rank, size, split_from, needed)""")
        self._levels.append(self._table(stacked.filter("needed").drop("needed")))
        largest_bucket = self._levels[-1].select("size").orderBy(F.desc("size")).first()
        self._largest.append(largest_bucket.size if largest_bucket else 0)

    def _split_buckets(self, level: int) -> DataFrame:
        """Return the buckets created by a split at ``level``, as children of their parent bucket."""
        representatives = self._levels[level].filter("split_from IS NOT NULL")
        return representatives.selectExpr(
            "split_from AS parent",
            f"{(1 << level) // 2}L AS lcp",
            "rank",
            "place AS first",
        )

    def _deepened(self, children: DataFrame, level: int) -> DataFrame:
        """Nest children that share the next ``2**level`` symbols in a deeper interval, which replaces them."""
        tied = (
            self._levels[level]
            .filter("size > 1")
            .selectExpr("place", "rank AS next_rank")
        )
        # Assign a unique key to each child that cannot match any other.
        children = children.join(
            tied, F.expr("first + lcp = place"), "left"
        ).selectExpr(*children.columns, "coalesce(next_rank, -1 - first) AS next_rank")
        keys = ["parent", "lcp", "next_rank"]
        aggregates = {"n": "count(*)", "start": "min(rank)", "leader": "min(first)"}
        if fits_in_task := self._largest[level + 1] <= self._task_share:
            over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
            with_stats = children.selectExpr(
                "*",
                *(
                    f"{expr} {over_clause} AS {name}"
                    for name, expr in aggregates.items()
                ),
            )
        else:
            group_stats = children.groupBy(*keys).agg(
                *(F.expr(expr).alias(name) for name, expr in aggregates.items())
            )
            with_stats = join_aggregated(children, group_stats, keys)
        stacked = with_stats.selectExpr(
            f"""stack(2, start, lcp + {1 << level}, rank, first, n > 1, parent, lcp, start, first, first = leader)
                AS (parent, lcp, rank, first, needed)"""
        )
        stacked = stacked.filter("needed").drop("needed")
        return stacked if fits_in_task else self._table(stacked)


def _rank_within_buckets(tied: DataFrame) -> DataFrame:
    """Add the ``rank``, ``size`` and ``first`` position of each suffix's new bucket, and the ``parent_size``."""
    return tied.selectExpr(
        "*",
        "parent + rank() OVER (PARTITION BY parent ORDER BY next_rank) - 1 AS rank",
        "count(*) OVER (PARTITION BY parent, next_rank) AS size",
        "min(place) OVER (PARTITION BY parent, next_rank) AS first",
        "count(*) OVER (PARTITION BY parent) AS parent_size",
    )


def _rank_in_blocks(tied: DataFrame, block_size: int) -> DataFrame:
    """Skew-safe ``_rank_within_buckets``: rank by prefix sums of the new bucket sizes, within and across blocks."""
    buckets = tied.groupBy("parent", "next_rank").agg(
        F.expr("count(*) AS size"), F.expr("min(place) AS first")
    )
    buckets = buckets.selectExpr("*", f"next_rank div {block_size} AS block")
    blocks = buckets.groupBy("parent", "block").agg(F.sum("size").alias("size"))
    blocks = blocks.selectExpr(
        "parent",
        "block",
        "parent + sum(size) OVER (PARTITION BY parent ORDER BY block) - size AS block_rank",
        "sum(size) OVER (PARTITION BY parent) AS parent_size",
    )
    rank_expr = "block_rank + sum(size) OVER (PARTITION BY parent, block ORDER BY next_rank) - size AS rank"
    return tied.join(
        buckets.join(blocks, ["parent", "block"]).selectExpr("*", rank_expr),
        ["parent", "next_rank"],
    )
