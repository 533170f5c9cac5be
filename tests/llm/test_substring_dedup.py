"""Test anchor-based substring deduplication against a brute-force set of all word windows."""

import hashlib

import pytest

from table_parity.llm import plans
from table_parity.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm import brute
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    load_sample_texts,
)
from tests.samples import collect_dicts, tuples


@pytest.mark.parametrize("width, vocabulary", [(7, 3), (4, 9)])
def test_removes_random_duplicate_spans_at_any_offset(
    spark, in_small_pieces, width, vocabulary
):
    texts = EDGE_CASE_TEXTS | {
        doc_id: " \n".join(generate_words(doc_id, doc_id, vocabulary))
        for doc_id in range(70)
    }
    texts[70] = f"Before\t{EDGE_CASE_TEXTS[-1]}  after "
    docs_df = documents(
        spark, texts, repeated=(8, 60), unnamed=(texts[50],)
    ).repartition(12)
    rows = collect_dicts(remove_repeated_passages(docs_df, width))
    expected_words = brute.remove_duplicate_spans(texts, width)
    texts[None], expected_words[None] = texts[50], brute.spaced(texts[50])
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = texts[row["doc_id"]]
        words = expected_words[row["doc_id"]]
        assert brute.spaced(row["text"]) == words and (
            row["n_removed"] or row["text"] == text
        )
        assert (row["n_words"], row["n_words"] - row["n_removed"]) == (
            len(brute.spaced(text)),
            len(words),
        )
        assert row["spans"] == row["a.b"] == "mine"
    assert [row["text"] for row in rows if row["doc_id"] == 70] == ["Before\tafter "]


def test_finds_maximal_spans_of_at_least_fifty_words_with_their_source(spark):
    source_words = generate_words(0, 300)
    words_by_doc = {
        1: source_words,
        2: [*generate_words(2, 3), *source_words[26:76], "end"],
        3: [*source_words[101:150], "end"],
        4: ["start", *source_words[163:300]],
        5: generate_words(5, 60) * 2,
    }
    docs_df = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}
    ).repartitionByRange(5, "doc_id")
    assert tuples(find_repeated_passages(docs_df)) == [
        (2, 3, 50, 1, 26),
        (4, 1, 137, 1, 163),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, {})).isEmpty()


def test_sample_data_dedup_matches_brute_force(spark, data_dir):
    texts, expected = load_sample_texts(data_dir), []
    for doc_id, retained_words in brute.remove_duplicate_spans(texts, 50).items():
        n_words = len(brute.spaced(texts[doc_id]))
        expected.append(
            (
                doc_id,
                n_words,
                n_words - len(retained_words),
                hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert tuples(plans.substring_dedup(spark, data_dir)) == expected
