"""Test phrase and proximity search against a brute-force scan."""

import hashlib

from table_parity.llm import plans
from table_parity.llm.decontamination import benchmark_overlap
from table_parity.llm.positional_index import PositionalIndex
from tests.llm import brute
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    load_sample_texts,
)
from tests.samples import collect_by_key, table, tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_exact_and_near_matches_agree_with_brute_force(spark, in_small_pieces):
    texts = EDGE_CASE_TEXTS | {
        doc_id: ", ".join(generate_words(doc_id, doc_id, vocabulary=5)).upper()
        for doc_id in range(60)
    }
    items = [
        (
            item_id,
            " ".join(generate_words(100 + item_id, 2 + item_id % 7, vocabulary=6)),
        )
        for item_id in range(1, 14)
    ]
    items += [
        items[0],
        (3, "w1 w1 w1"),
        (20, None),
        (21, " ... "),
        (22, "ZOë-Ünï"),
        (None, "one"),
        (23, "kelvin"),
    ]
    index = PositionalIndex.build(
        documents(spark, texts, repeated=(50,), unnamed=(texts[40],))
    )
    actual = collect_by_key(
        benchmark_overlap(
            index,
            table(spark, BENCHMARK_SCHEMA, *items),
            width=4,
            min_share=0.25,
            slop=2,
        ),
        "doc_id",
    )
    phrases = {
        shingle
        for _, text in items
        for shingle in brute.get_shingles(brute.alphanumeric(text), 4)
    }
    assert actual.keys() == texts.keys()
    for doc_id, (n_words, n_hit, item_ids) in brute.find_benchmark_hits(
        texts, items, 4
    ).items():
        n_near = brute.count_proximity_match_words(
            brute.alphanumeric(texts[doc_id]), phrases, 2
        )
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            n_words,
            n_hit,
            n_near,
            item_ids,
            0 < n_words <= 4 * n_hit,
        )


def test_five_percent_overlap_is_contaminated_and_insertion_is_near_match(spark):
    item_words = generate_words(0, 13)
    words_by_doc = {
        1: [*item_words, *generate_words(1, 247)],
        2: [*item_words, *generate_words(1, 248)],
        3: [*item_words[:6], "inserted", *item_words[6:]],
    }
    index = PositionalIndex.build(
        documents(
            spark, {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}
        )
    )
    overlap_df = benchmark_overlap(
        index, table(spark, BENCHMARK_SCHEMA, (7, " ".join(item_words)))
    )
    actual_df = overlap_df.select("doc_id", "n_hit", "n_near", "contaminated")
    assert tuples(actual_df) == [
        (1, 13, 13, True),
        (2, 13, 13, False),
        (3, 0, 14, False),
    ]
    assert (
        tuples(
            benchmark_overlap(index, table(spark, BENCHMARK_SCHEMA)).select(
                "n_hit", "items"
            )
        )
        == [(0, [])] * 3
    )


def test_empty_input_returns_no_rows_and_null_text_has_no_hits(spark):
    benchmark_df = table(spark, BENCHMARK_SCHEMA, (1, "a"))
    assert benchmark_overlap(
        PositionalIndex.build(documents(spark, {})), benchmark_df
    ).isEmpty()
    null_text_index = PositionalIndex.build(documents(spark, {1: None}))
    assert tuples(benchmark_overlap(null_text_index, benchmark_df)) == [
        (1, 0, 0, 0, [], False)
    ]


def test_sample_data_hits_match_brute_force(spark, data_dir):
    hits = brute.find_benchmark_hits(
        load_sample_texts(data_dir),
        load_sample_texts(data_dir, "benchmark").items(),
        13,
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            0 < n_words <= 20 * n_hit,
        )
        for doc_id, (n_words, n_hit, item_ids) in sorted(hits.items())
    ]
    assert (
        tuples(plans.benchmark_contamination(spark, data_dir).drop("n_near"))
        == expected
    )
    assert any(row[-1] for row in expected)
