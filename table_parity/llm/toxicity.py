"""Scoring texts for toxicity by weak supervision (Ratner et al., 2016).

Lexicon and pattern voters vote on every document. A generative model learns from the counts of their vote patterns
how accurate and how correlated they are, and gives each document a probability of being toxic. A logistic regression
is trained on those probabilities, so it learns from unlabelled documents too, and it alone gives the score.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructField, StructType

from table_parity.llm.arrays import counts_to_offsets
from table_parity.llm.cluster import (
    Scratch,
    join_on_doc_id,
    sample_by_hash,
    map_chunks,
    select_texts,
)
from table_parity.llm.label_model import UNKNOWN, LabelModel
from table_parity.llm.lexicons import SEED_LEXICONS, Lexicons
from table_parity.llm.voters import (
    NUM_WORD_FEATURES,
    TextSignals,
    feature_count,
    get_voter_labels,
)

MAX_LABELLED = 20_000
MAX_TRAINING = 30_000
REG_PARAM = 1e-4
ITERATIONS = 40
# Every iteration is a job over the bounded sample, so it is kept in a few partitions.
TRAINING_TASKS = 4
# No posterior is trusted beyond this, which also keeps the regression finite when all rows are of one kind.
POSTERIOR_EPSILON = 1e-4

EXAMPLES_SCHEMA = StructType(
    [StructField("features", VectorUDT()), StructField("posterior", DoubleType())]
)


@dataclass(frozen=True)
class ToxicityModel:
    lexicons: Lexicons
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seeds: Mapping[str, str] = SEED_LEXICONS,
        max_labelled: int = MAX_LABELLED,
        max_training: int = MAX_TRAINING,
    ) -> "ToxicityModel":
        """Learn from the texts of ``docs``, the word lists ``seeds`` and ``labels`` of ``doc_id`` and ``toxic``.

        At most ``max_labelled`` labelled documents induce further lexicons and anchor the label model, which sees
        the votes on all documents. The classifier is trained on at most ``max_training`` documents, labelled or not.
        Both samples go by a hash of the id. Null labels and rows without an id are ignored, a document with both
        labels counts as toxic, and without any labels the seeds decide alone.
        """
        texts = select_texts(docs)
        doc_ids = texts.select("doc_id").distinct()
        known = (
            labels.where("toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.expr("max(bigint(boolean(toxic))) AS label"))
        )
        with Scratch(docs.sparkSession, "toxicity") as scratch:
            known = scratch.table(
                sample_by_hash(doc_ids.join(known, "doc_id"), max_labelled)
            )
            lexicons = Lexicons.induce(
                scratch.table(join_on_doc_id(texts, known, "inner")), seeds, scratch
            )
            texts = join_on_doc_id(texts, known).fillna({"label": UNKNOWN})
            label_model = _fit_label_model(texts, lexicons)
            sample = join_on_doc_id(
                texts, scratch.table(sample_by_hash(doc_ids, max_training)), "inner"
            )
            examples = scratch.table(
                map_chunks(
                    sample,
                    partial(_build_examples, lexicons, label_model),
                    EXAMPLES_SCHEMA,
                )
            )
            return cls(
                lexicons,
                label_model,
                *_fit_classifier(examples, feature_count(lexicons)),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """The ``doc_id`` and a ``score`` from 0 to 1 for every row, from its whole text and nothing else.

        A null text scores as an empty one. Repeated rows and rows without an id are scored like any other.
        """
        return map_chunks(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
            self._score,
            "doc_id long, score double",
        )

    def voters(self) -> list[dict]:
        """What was learned of each voter: its accuracy, the voter that it goes with most, and their correlation."""
        names = list(get_voter_labels(self.lexicons))
        model = self.label_model
        figures = zip(
            names,
            model.accuracies.tolist(),
            model.parents,
            model.correlations.tolist(),
            strict=True,
        )
        return [
            {
                "voter": name,
                "accuracy": accuracy,
                "parent": names[parent],
                "correlation": correlation,
            }
            for name, accuracy, parent, correlation in figures
        ]

    def _score(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        evidence = TextSignals(chunk, self.lexicons)
        texts, slots, values = evidence.word_features()
        from_words = np.bincount(texts, values * self.weights[slots], len(chunk))
        log_odds = (
            self.intercept
            + from_words
            + (evidence.lexicon_features() * self.weights[NUM_WORD_FEATURES:]).sum(
                axis=1
            )
        )
        return pa.record_batch(
            {"doc_id": chunk["doc_id"], "score": 0.5 + 0.5 * np.tanh(log_odds / 2)}
        )


def _fit_label_model(texts: DataFrame, lexicons: Lexicons) -> LabelModel:
    """Count the vote patterns of all ``texts``. Their number depends on the voters, not on the size of the corpus."""

    def vote(chunk: pa.RecordBatch) -> pa.RecordBatch:
        evidence = TextSignals(chunk, lexicons)
        return pa.record_batch(
            {
                "votes": [row.tobytes() for row in evidence.votes()],
                "label": evidence.labels,
            }
        )

    patterns = (
        map_chunks(texts, vote, "votes binary, label long")
        .groupBy("votes", "label")
        .count()
        .toArrow()
    )
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    claims = np.array(list(get_voter_labels(lexicons).values()))
    votes = np.frombuffer(b"".join(patterns["votes"].to_pylist()), bool).reshape(
        -1, len(claims)
    )
    return LabelModel.fit(
        votes, patterns["count"].to_numpy(), patterns["label"].to_numpy(), claims
    )


def _build_examples(
    lexicons: Lexicons, label_model: LabelModel, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Each text's features as a sparse vector, and its posterior label."""
    evidence = TextSignals(chunk, lexicons)
    dense = evidence.lexicon_features()
    rows, columns = np.nonzero(dense)
    both = zip(
        evidence.word_features(),
        (rows, NUM_WORD_FEATURES + columns, dense[rows, columns]),
        strict=True,
    )
    texts, slots, values = map(np.concatenate, both)
    order = np.argsort(texts, kind="stable")
    offsets = counts_to_offsets(np.bincount(texts, minlength=len(chunk)))
    parts = [
        np.zeros(len(chunk), np.int8),
        np.full(len(chunk), feature_count(lexicons), np.int32),
        pa.ListArray.from_arrays(offsets, slots[order].astype(np.int32)),
        pa.ListArray.from_arrays(offsets, values[order]),
    ]
    vectors = pa.StructArray.from_arrays(parts, VectorUDT.sqlType().names).cast(
        to_arrow_type(VectorUDT())
    )
    posteriors = np.where(
        evidence.labels == UNKNOWN,
        label_model.posterior(evidence.votes()),
        evidence.labels,
    )
    return pa.record_batch(
        {
            "features": vectors,
            "posterior": posteriors.clip(POSTERIOR_EPSILON, 1 - POSTERIOR_EPSILON),
        }
    )


def _fit_classifier(examples: DataFrame, n_features: int) -> tuple[np.ndarray, float]:
    """The weights and the intercept of least expected loss: an example counts under both labels, by their odds."""
    if examples.isEmpty():
        return np.zeros(n_features), float(np.log(POSTERIOR_EPSILON))
    weighted = examples.selectExpr(
        "features", "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=REG_PARAM,
        maxIter=ITERATIONS,
        standardization=False,
    )
    fitted = regression.fit(weighted.coalesce(TRAINING_TASKS))
    return fitted.coefficients.toArray(), fitted.intercept
