"""Test the trigram model against an in-memory reference implementation and on held-out texts."""

import math
import zlib
from collections import Counter

import pytest

from table_parity.llm import plans
from table_parity.llm.language_model import DISCOUNTS, LanguageModel
from table_parity.llm.ngram_trie import QUANTISATION_STEP
from table_parity.llm.vocabulary import FIRST_WORD, Vocabulary
from tests.llm.brute import KneserNey, windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    load_sample_texts,
)
from tests.samples import collect_by_key

TRAINING_TEXTS = {
    doc_id: " ".join(generate_words(doc_id, 3 * doc_id, vocabulary=2 + doc_id))
    for doc_id in range(40)
} | {40: None}
SCORING_TEXTS = (
    EDGE_CASE_TEXTS
    | TRAINING_TEXTS
    | {
        doc_id: " ".join(generate_words(doc_id, 50, 60)).upper()
        for doc_id in range(50, 60)
    }
)


def assert_counts_and_base_scores(scores: dict, texts: dict, counts: Counter) -> None:
    assert scores.keys() == texts.keys()
    n_train_tokens = counts.total()
    for doc_id, row in scores.items():
        tokens = KneserNey.tokens(texts[doc_id])
        n_known = sum(token in counts for token in tokens)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            len(tokens),
            n_known,
            n_train_tokens,
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (n_train_tokens + len(counts) + 1))
            for token in tokens
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-9, abs=1e-9)


def estimate_discount(texts: list) -> float:
    trigram_counts = Counter(
        trigram
        for text in texts
        for trigram in windows([KneserNey.START, *KneserNey.tokens(text)], 3)
    )
    count_of_counts = Counter(trigram_counts.values())
    return count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])


@pytest.mark.parametrize("discounts", [DISCOUNTS, (0.8, 1.0), (0.5, 0.7)])
def test_scores_match_kneser_ney_within_quantisation_error(
    spark, in_small_pieces, tmp_path, discounts
):
    LanguageModel.train(
        documents(spark, TRAINING_TEXTS, repeated=(9,)),
        str(tmp_path / "a model"),
        discounts,
    )
    model = LanguageModel(spark, str(tmp_path / "a model"))
    texts = [*TRAINING_TEXTS.values(), TRAINING_TEXTS[9]]
    reference = KneserNey(
        texts, (discounts[0], discounts[1] or estimate_discount(texts))
    )
    assert model.shards().count() > 3
    scores = collect_by_key(
        model.score(
            documents(spark, SCORING_TEXTS, repeated=(51, -5), unnamed=("w1",))
        ),
        "doc_id",
    )
    assert_counts_and_base_scores(scores, SCORING_TEXTS, reference.counts)
    for doc_id, row in scores.items():
        assert row["score"] == pytest.approx(
            reference.score(SCORING_TEXTS[doc_id]),
            abs=1.5 * QUANTISATION_STEP * row["n_tokens"],
        )


def assert_kneser_ney_scores(
    model: LanguageModel, reference: KneserNey, texts: dict, repeated: tuple = ()
) -> None:
    scores = collect_by_key(
        model.score(documents(model.spark, texts, repeated=repeated)), "doc_id"
    )
    assert_counts_and_base_scores(scores, texts, reference.counts)
    for doc_id, row in scores.items():
        assert row["score"] == pytest.approx(
            reference.score(texts[doc_id]),
            abs=1.5 * QUANTISATION_STEP * row["n_tokens"],
        )


def test_vocabulary_size_limit_does_not_affect_scores(spark, in_small_pieces):
    model = LanguageModel.train(documents(spark, TRAINING_TEXTS), None, (0.5, 0.7), 8)
    assert_kneser_ney_scores(
        model,
        KneserNey(TRAINING_TEXTS.values(), (0.5, 0.7)),
        SCORING_TEXTS,
        repeated=(51,),
    )
    assert len(Vocabulary(model.folder).counts) <= FIRST_WORD + 8


def test_ngrams_stay_distinct_when_vocabulary_exceeds_small_id_range(spark):
    texts = {
        doc_id: " ".join(f"w{doc_id}x{i}" for i in range(1000)) for doc_id in range(530)
    }
    model = LanguageModel.train(documents(spark, texts), discounts=(0.5, 0.7))
    scoring_texts = {1: texts[1], 2: texts[2].replace("x", "y"), 3: "w3x1 w3x2 w4x3"}
    assert_kneser_ney_scores(
        model, KneserNey(texts.values(), (0.5, 0.7)), scoring_texts
    )


def test_singleton_trigrams_are_stored_and_contribute_to_scores(spark):
    model = LanguageModel.train(documents(spark, {1: "a b c", 2: "d b e"}))
    assert model.shards().groupBy().sum("n_trigrams").first()[0] == 6
    assert_kneser_ney_scores(
        model, KneserNey(["a b c", "d b e"], (0.8, 6 / 8)), {1: "a b c", 2: "a b e"}
    )


def test_handles_empty_training_and_scoring_input(spark):
    model = LanguageModel.train(documents(spark, {}))
    assert_counts_and_base_scores(
        collect_by_key(model.score(documents(spark, {1: "a b"})), "doc_id"),
        {1: "a b"},
        Counter(),
    )
    assert model.score(documents(spark, {})).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_sample_data(spark, data_dir):
    texts = load_sample_texts(data_dir)
    scores = collect_by_key(plans.language_model_scores(spark, data_dir), "doc_id")
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    assert {doc_id for doc_id, row in scores.items() if row["held_out"]} == held_out_ids
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in KneserNey.tokens(texts[doc_id])
    )
    assert_counts_and_base_scores(scores, texts, counts)
    assert sum(
        scores[doc_id]["score"] > scores[doc_id]["base_score"]
        for doc_id in held_out_ids
    ) > 0.9 * len(held_out_ids)
