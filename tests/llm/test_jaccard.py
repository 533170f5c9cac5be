"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from table_parity.llm import plans
from table_parity.llm.jaccard import jaccard_join, group_near_duplicates
from tests.llm import brute
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    load_sample_texts,
)
from tests.samples import tuples


@pytest.fixture(scope="module")
def texts() -> dict:
    """Return a large near-duplicate group, a chain, pairs at and just below 0.8, and texts shorter than a shingle."""
    rng = random.Random(4)
    base_words = generate_words(1, 120)
    chain_words = generate_words(2, 200)

    def make_near_duplicate(n_edits: int) -> list[str]:
        edit_positions = rng.sample(range(0, 120, 7), n_edits)
        return [
            "edit" if i in edit_positions else word for i, word in enumerate(base_words)
        ][: rng.randrange(105, 121)]

    variants = [
        *(make_near_duplicate(i % 5) for i in range(45)),
        *(chain_words[start : start + 80] for start in range(0, 48, 6)),
        *(generate_words(3, length) for length in (24, 20)),
        *(generate_words(5, length) for length in (25, 20)),
        *(
            text.split()
            for text in (
                "Two words",
                "two WORDS",
                "two words more",
                "a a a a a a a",
                "a a a a a",
            )
        ),
    ]
    extra_edge_cases = {100: EDGE_CASE_TEXTS[-1] + " and more", 101: None, 102: "ONE"}
    return EDGE_CASE_TEXTS | dict(enumerate(map(" ".join, variants))) | extra_edge_cases


def expected_groups(texts: dict, width: int, threshold: Fraction) -> list[tuple]:
    shingle_sets = brute.build_shingle_sets(texts, width)
    components = brute.components(
        shingle_sets, brute.find_jaccard_pairs(shingle_sets, threshold)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def test_join_returns_each_similar_pair_of_distinct_sets_once(
    spark, in_small_pieces, texts
):
    members, edges = map(tuples, jaccard_join(documents(spark, texts, repeated=(3,))))
    shingles = brute.build_shingle_sets(texts, 5)
    canonical_ids = {
        a: min(b for b in shingles if b == a or shingles[b] == shingles[a] != set())
        for a in shingles
    }
    assert members == [
        (doc_id, len(shingles[doc_id]), canonical_ids[doc_id])
        for doc_id in sorted(shingles)
    ]
    expected = brute.find_jaccard_pairs(
        {doc_id: shingles[doc_id] for doc_id in canonical_ids.values()}, Fraction(4, 5)
    )
    assert edges == [(*pair, similarity) for pair, similarity in expected.items()]
    assert min(expected.values()) == 0.8


def test_skipping_already_connected_sets_preserves_groups(
    spark, in_small_pieces, texts
):
    docs_df = documents(spark, texts, repeated=(3, -5), unnamed=(texts[0],))
    assert tuples(group_near_duplicates(docs_df)) == expected_groups(
        texts, 5, Fraction(4, 5)
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, {})).isEmpty()


def test_sample_data_groups_match_brute_force(spark, data_dir):
    expected = expected_groups(load_sample_texts(data_dir), 4, Fraction(85, 100))
    assert tuples(plans.jaccard_groups(spark, data_dir)) == expected
