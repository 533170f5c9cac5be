"""Detection of benchmark contamination in training documents."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.llm.positional_index import PositionalIndex

WINDOW_WORDS = 13
MIN_OVERLAP_RATIO = 0.05
SLOP = 2

NEW_WORD_COUNT_EXPR = """greatest(0, end_word - greatest(first_word, max(end_word) OVER (
    PARTITION BY doc_id, slop ORDER BY first_word, end_word ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)))"""


def benchmark_overlap(
    index: PositionalIndex,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    min_share: float = MIN_OVERLAP_RATIO,
    slop: int = SLOP,
) -> DataFrame:
    """Return one row per indexed ``doc_id`` with its overlap against ``benchmark`` (``item_id`` and ``text``).

    Benchmark items are split into n-grams of ``width`` words; a shorter item forms a single n-gram. ``n_hit`` counts
    how many of a document's ``n_words`` are covered by exact n-gram matches, and ``items`` lists the matching item ids
    as sorted strings. A document is ``contaminated`` if ``n_hit`` is positive and at least ``min_share`` of its words.
    ``n_near`` counts the words covered by matches within the given ``slop``, which also detects lightly edited copies.

    Null and empty texts have no words and never match, on either side. Duplicate rows count once, documents without
    an id are excluded, and other columns are ignored.
    """
    threshold = Fraction(min_share).limit_denominator(10**6)
    matches = index.search(benchmark, width, tuple({0, slop})).repartition("doc_id")
    hits = matches.withColumn("n_new", F.expr(NEW_WORD_COUNT_EXPR)).groupBy("doc_id")
    hits = hits.agg(
        F.expr("sum(n_new) FILTER (WHERE slop = 0) AS n_hit"),
        F.expr(f"sum(n_new) FILTER (WHERE slop = {slop}) AS n_near"),
        F.expr("sort_array(collect_set(item_id) FILTER (WHERE slop = 0)) AS items"),
    )
    overlap = (
        index.documents().join(hits, "doc_id", "left").fillna(0, ["n_hit", "n_near"])
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "n_near",
        "coalesce(items, array()) AS items",
        f"n_hit > 0 AND n_hit * {threshold.denominator} >= n_words * {threshold.numerator} AS contaminated",
    )
