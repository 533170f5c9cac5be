"""Test that mixing keeps each source within one block of its target share at every position."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from table_parity.llm import plans
from table_parity.llm.mixing import BLOCK_DOCS, mix_sources, compute_temperature_weights
from table_parity.llm.pfair import pfair_schedule
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.samples import collect_dicts, table, tuples

WEIGHTS = {"web": 5, "books": 3, "code": 1, None: 2, "spam": 0, "absent": 4}


@pytest.fixture
def corpus(spark):
    docs_df = documents(
        spark,
        EDGE_CASE_TEXTS | {doc_id: "same" for doc_id in range(300)},
        repeated=(7,),
        unnamed=(None, "a"),
    )
    sources_expr = "array('web', 'web', 'web', 'web', 'web', 'books', 'code', 'spam', 'unnamed', NULL)"
    return docs_df.withColumn("source", F.expr(f"{sources_expr}[pmod(doc_id, 10)]"))


def compute_max_lag(scheduled_sources: list, weights: dict) -> Fraction:
    counts, max_lag = Counter(), 0
    for elapsed, source in enumerate(scheduled_sources, 1):
        counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(
                    counts[key]
                    - Fraction(elapsed * weights[key], sum(weights.values()))
                )
                for key in weights
            ),
        )
    return max_lag


def earliest_deadline_first(weights: list[int], n_slots: int) -> list[tuple]:
    total_weight = sum(weights)
    block_counts = [0] * len(weights)
    schedule = []
    for slot in range(n_slots):
        lanes = enumerate(zip(block_counts, weights, strict=True))
        pending = [
            (-(-(j + 1) * total_weight // w), i, j * total_weight // w)
            for i, (j, w) in lanes
            if w
        ]
        deadline, lane, release = min(job for job in pending if job[2] <= slot)
        schedule.append((slot, lane, block_counts[lane], release, deadline))
        block_counts[lane] += 1
    return schedule


def collect_in_order(mixed_df) -> list[dict]:
    rows = sorted(collect_dicts(mixed_df.drop("text")), key=lambda row: row["position"])
    assert [row["position"] for row in rows] == list(range(len(rows)))
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    return rows


@pytest.mark.parametrize(
    "weights", [[1], [4, 0, 6], [30, *[1] * 30], [97, 53, 31, 17, 2, 1, 1]]
)
def test_pfair_lag_stays_below_one_block(spark, weights):
    schedule = tuples(
        pfair_schedule(
            table(spark, "lane long, weight long", *enumerate(weights)),
            2 * sum(weights),
        )
    )
    assert schedule == earliest_deadline_first(weights, 2 * sum(weights))
    assert (
        compute_max_lag([lane for _, lane, *_ in schedule], dict(enumerate(weights)))
        < 1
    )


def test_pfair_matches_earliest_deadline_first_for_large_weights_with_long_period(
    spark,
):
    weights = [
        round(n_rows**0.7 * 10**15)
        for n_rows in (900, 1, 2, 3, 5, 8, 13, 21, 34, 55, 1)
    ]
    schedule = tuples(
        pfair_schedule(
            table(spark, "lane long, weight long", *enumerate(weights)), 3000
        )
    )
    assert schedule == earliest_deadline_first(weights, 3000)


@pytest.mark.parametrize("repeat", [True, False])
def test_blocks_follow_weights_until_last_or_first_source_is_exhausted(corpus, repeat):
    rows = collect_in_order(mix_sources(corpus, WEIGHTS, block_docs=3, repeat=repeat))
    lanes = [row["source"] if row["source"] in WEIGHTS else None for row in rows]
    assert lanes[::3] == lanes[1::3] == lanes[2::3]
    assert compute_max_lag(lanes[::3], WEIGHTS | {"absent": 0}) < 1
    eligible_counts = Counter(
        doc_id
        for (doc_id,) in tuples(corpus.filter("NOT source <=> 'spam'").select("doc_id"))
    )
    first_epoch_counts = Counter(row["doc_id"] for row in rows if row["epoch"] == 0)
    if repeat:
        assert first_epoch_counts == eligible_counts
    else:
        assert (
            first_epoch_counts < eligible_counts
            and first_epoch_counts.total() == len(rows)
            and lanes.count("books") == 30
        )
    assert {(row["row"], row["a.b"]) for row in rows} == {("mine", "mine")}


def test_order_depends_on_seed_but_not_partitioning(corpus):
    baseline, coalesced, reseeded = (
        tuples(mix_sources(docs_df, WEIGHTS, seed=seed).select("position", "doc_id"))
        for docs_df, seed in ((corpus, 0), (corpus.coalesce(1), 0), (corpus, 1))
    )
    assert baseline == coalesced != reseeded


def test_small_and_null_sources_are_weighted_separately(spark):
    docs_df = spark.range(99).selectExpr(
        "CASE WHEN id < 64 THEN 'large' WHEN id < 90 THEN string(id) END AS source"
    )
    weights = dict(compute_temperature_weights(docs_df, exponent=0.5).collect())
    expected = {"large": 8, None: 3} | {str(i): 1 for i in range(64, 90)}
    assert {
        source: weight / weights["64"] for source, weight in weights.items()
    } == expected


def test_temperature_downweights_dominant_source_among_many_small_sources(
    spark, in_small_pieces
):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "'same' AS text", "if(id < 1000, 'hot', string(id)) AS source"
    )
    weights = dict(tuples(compute_temperature_weights(docs_df)))
    rows = collect_in_order(
        mix_sources(docs_df, compute_temperature_weights(docs_df), block_docs=1)
    )
    expected_shares = {
        source: (1000**0.7 if source == "hot" else 1) / (1000**0.7 + 2000)
        for source in weights
    }
    assert {row["source"]: row["target_share"] for row in rows} == pytest.approx(
        expected_shares
    )
    assert sorted(row["doc_id"] for row in rows if row["epoch"] == 0) == list(
        range(3000)
    )
    sources = list(weights)
    schedule = earliest_deadline_first(list(weights.values()), 4500)
    assert [row["source"] for row in rows[:4500]] == [
        sources[lane] for _, lane, *_ in schedule
    ]


def test_empty_input_returns_no_rows_and_fractional_weights_raise(corpus):
    empty_df = corpus.filter("false")
    assert mix_sources(empty_df, compute_temperature_weights(empty_df)).isEmpty()
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(corpus, {"web": 0.7})


def test_sample_data_mix_includes_all_documents_and_meets_target_shares(
    spark, data_dir
):
    rows = collect_in_order(plans.source_mix(spark, data_dir))
    assert {row["doc_id"] for row in rows} == load_sample_texts(data_dir).keys()
    target_shares = {
        row["source"]: Fraction(row["target_share"]).limit_denominator() for row in rows
    }
    assert (
        compute_max_lag([row["source"] for row in rows[::BLOCK_DOCS]], target_shares)
        < 1
    )
