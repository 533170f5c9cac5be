"""Test the label model on simulated labelling functions and the classifier on held-out labels."""

import zlib
from pathlib import Path

import numpy as np
import pytest

from table_parity.llm import plans
from table_parity.llm.label_model import UNKNOWN, LabelModel
from table_parity.llm.toxicity import ToxicityModel
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.samples import collect_by_key, table, tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.3
    vote_rates = np.where(
        true_labels[:, None],
        [0.9, 0.8, 0.7, 0.85, 0.75, 0.6],
        [0.05, 0.1, 0.05, 0.1, 0.02, 0.3],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack(
        [votes, *(votes[:, -1] ^ (rng.random(len(votes)) < 0.02) for _ in range(3))]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), UNKNOWN), np.ones(9, int)
    )
    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.05
    )
    correlated_pairs = [
        sorted((voter, model.parents[voter]))
        for voter in range(1, 9)
        if model.correlations[voter] > 0.9
    ]
    assert sorted(correlated_pairs) == [[5, 6], [5, 7], [5, 8]]
    majority_vote_accuracy = ((votes.mean(axis=1) > 0.5) == true_labels).mean()
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > max(
        0.96, majority_vote_accuracy + 0.05
    )


def test_learns_unknown_toxic_vocabulary_from_few_labels(spark, in_small_pieces):
    # The toxic terms are synthetic: each toxic text uses its own inflections of the stem "zork".
    def generate_text(doc_id: int) -> str:
        toxic_words = (
            [f"Zork{doc_id}x{form}," for form in range(3)] if doc_id % 4 == 0 else []
        )
        return " ".join(
            [
                *generate_words(doc_id, 30, 400),
                *toxic_words,
                *generate_words(1000 + doc_id, 30, 400),
            ]
        )

    texts = EDGE_CASE_TEXTS | {
        doc_id: generate_text(doc_id) for doc_id in range(1, 400)
    }
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(1, 80)]
    labels += [(4, 1), (4, 0), (90, None), (None, 1), (999, 1)]
    docs_df = documents(spark, texts, repeated=(8, 101), unnamed=(texts[200],))
    model = ToxicityModel.fit(
        docs_df,
        table(spark, LABELS_SCHEMA, *labels, (-5, 0), (-4, 0)),
        max_labelled=70,
        max_training=300,
    )
    rows = tuples(model.score(docs_df))
    scores = dict(rows)
    assert len(rows) == len(texts) + 3 == len(set(rows)) + 2
    assert {doc_id for doc_id, score in rows if score >= 0.5} == {
        None,
        *range(4, 400, 4),
    }
    assert (
        scores[None] == scores[200]
        and scores[-5] == scores[-4]
        and all(0 <= score <= 1 for _, score in rows)
    )
    assert {row["voter"]: row["accuracy"] for row in model.voters()}[
        "dense_sure_stems_4"
    ] > 0.9


def test_falls_back_to_seed_lexicons_without_labels(spark):
    # The insults are synthetic test data.
    insults = [
        "you stupid idiot, shut up",
        "what a pathetic worthless loser you are",
        "dumb clown, useless trash",
    ]
    texts = {
        n: " ".join(
            [*generate_words(n, 25, 300), insults[n % 3] if n % 5 == 0 else "thank you"]
        )
        for n in range(200)
    }
    docs_df = documents(spark, texts)
    scores = tuples(
        ToxicityModel.fit(docs_df, table(spark, LABELS_SCHEMA)).score(docs_df)
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == set(range(0, 200, 5))


def test_empty_input_returns_no_rows_and_empty_model_predicts_non_toxic(spark):
    model = ToxicityModel.fit(documents(spark, {}), table(spark, LABELS_SCHEMA))
    assert model.score(documents(spark, {})).isEmpty()
    assert model.score(documents(spark, {1: "hello"})).first().score < 0.5


def test_predicts_held_out_sample_labels(spark, data_dir):
    # Use the larger sample: it has about 100 held-out toxic documents, while the smaller one has only six.
    data_dir = str(Path(data_dir).with_name("sf0.1"))
    scores = collect_by_key(plans.toxicity_scores(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    labels = tuples(
        plans.read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    )
    outcomes = [
        (scores[doc_id]["predicted"], toxic)
        for doc_id, toxic in labels
        if scores[doc_id]["held_out"]
    ]
    assert outcomes.count((1, 1)) >= 9 * outcomes.count((0, 1)) and outcomes.count(
        (1, 0)
    ) <= 0.005 * len(outcomes)
