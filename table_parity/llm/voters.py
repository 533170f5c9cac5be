"""Toxicity signals for a batch of texts: votes from rule-based labelling functions and linear classifier features."""

import numpy as np
import pyarrow as pa

from table_parity.llm.arrays import find_runs
from table_parity.llm.label_model import UNKNOWN
from table_parity.llm.lexicons import Lexicons, hash_cues, hash_words
from table_parity.llm.words import ALPHANUMERIC_LOWER_TABLE, Words

# Hostile English phrases and second-person pronouns.
HOSTILE_PHRASES = (
    "shut up",
    "go to hell",
    "drop dead",
    "kill yourself",
    "i hate you",
    "nobody likes you",
)
SECOND_PERSON = "you your yourself u"

# Minimum fraction of a text's words for cues to count as dense, and maximum distance in words between cues in a burst.
DENSITY_THRESHOLD = 0.005
BURST_WORDS = 40
SECOND_PERSON_WINDOW = 3

NUM_WORD_FEATURES = 1 << 16

# The label that each pattern voter assigns when it fires.
PATTERN_VOTER_LABELS = {
    "burst": 1,
    "varied": 1,
    "addressed": 1,
    "hostile_phrase": 1,
    "shouting": 1,
    "exclaiming": 1,
    "no_cues": 0,
    "stray_cues": 0,
}


def get_voter_labels(lexicons: Lexicons) -> dict[str, int]:
    """Return the label that each voter assigns, in the column order of ``TextSignals.votes``."""
    return {
        f"{rule}_{name}": 1 for rule in ("any", "dense") for name in lexicons.names
    } | PATTERN_VOTER_LABELS


def feature_count(lexicons: Lexicons) -> int:
    return NUM_WORD_FEATURES + 3 * (len(lexicons.names) + 1)


class TextSignals:
    """Extracts votes and features from the ``text`` column. In training, ``label`` enables leave-one-out lookups."""

    def __init__(self, chunk: pa.RecordBatch, lexicons: Lexicons):
        self._words = words = Words.of(chunk, ALPHANUMERIC_LOWER_TABLE)
        self.labels = (
            chunk["label"].to_numpy()
            if "label" in chunk.schema.names
            else np.full(len(chunk), UNKNOWN)
        )
        self._hits, bitmasks = lexicons.find(words, hash_cues(words), self.labels)
        hits_by_lexicon = [
            self._per_text(self._hits[bitmasks >> bit & 1 == 1])
            for bit in range(len(lexicons.names))
        ]
        # One column per lexicon, plus a final column for all lexicons combined.
        self._n_hits = np.stack([*hits_by_lexicon, self._per_text(self._hits)], axis=1)
        self._shares = self._n_hits / np.maximum(words.counts, 1)[:, None]
        self._is_dense = (self._n_hits > 1) & (self._shares >= DENSITY_THRESHOLD)

    def votes(self) -> np.ndarray:
        """Return a boolean matrix of which voters fire: one row per text, columns in ``get_voter_labels`` order."""
        words, hits = self._words, self._hits
        is_burst = (np.diff(hits) <= BURST_WORDS) & (np.diff(words.owners[hits]) == 0)
        _, unique_indices = np.unique(
            words.hashes[hits] + words.owners[hits].view(np.uint64), return_index=True
        )
        pattern_votes = {
            "burst": self._per_text(hits[1:][is_burst]) > 0,
            "varied": self._per_text(hits[unique_indices]) > 2,
            "addressed": self._per_text(self._addressed()) > 0,
            "hostile_phrase": self._per_text(
                np.concatenate([self._phrase(phrase) for phrase in HOSTILE_PHRASES])
            )
            > 0,
            "shouting": [text.isupper() for text in words.texts],
            "exclaiming": [b"!!!" in text for text in words.texts],
            "no_cues": self._n_hits[:, -1] == 0,
            "stray_cues": self._shares[:, -1] < DENSITY_THRESHOLD,
        }
        return np.column_stack(
            [
                self._n_hits[:, :-1] > 0,
                self._is_dense[:, :-1],
                *map(pattern_votes.get, PATTERN_VOTER_LABELS),
            ]
        )

    def word_features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return hashed bag-of-words features as (row indices, feature indices, values), L2-normalized per text."""
        keys = np.sort(
            self._words.owners * NUM_WORD_FEATURES
            + (self._words.hashes & (NUM_WORD_FEATURES - 1)).view(np.int64)
        )
        row_indices, feature_indices = np.divmod(
            keys[find_runs(keys)[0]], NUM_WORD_FEATURES
        )
        return (
            row_indices,
            feature_indices,
            np.maximum(np.bincount(row_indices), 1)[row_indices] ** -0.5,
        )

    def lexicon_features(self) -> np.ndarray:
        """Return cue count and density features per text and lexicon. These are indexed after the word features."""
        return np.hstack(
            [
                np.log1p(self._n_hits),
                np.log1p(self._shares / DENSITY_THRESHOLD),
                self._is_dense,
            ]
        )

    def _per_text(self, positions: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._words.owners[positions], minlength=len(self._words.counts)
        )

    def _addressed(self) -> np.ndarray:
        """Return the positions of second-person pronouns within ``SECOND_PERSON_WINDOW`` words before a cue."""
        words = self._words
        preceding = self._hits[:, None] - np.arange(1, SECOND_PERSON_WINDOW + 1)
        preceding = preceding[
            preceding >= words.offsets[words.owners[self._hits]][:, None]
        ]
        return preceding[np.isin(words.hashes[preceding], hash_words(SECOND_PERSON))]

    def _phrase(self, phrase: str) -> np.ndarray:
        """Return the word positions at which ``phrase`` starts."""
        words = self._words
        phrase_hashes = hash_words(phrase)
        starts = np.flatnonzero(words.hashes == phrase_hashes[0])
        starts = starts[
            starts + len(phrase_hashes) <= words.offsets[words.owners[starts] + 1]
        ]
        return starts[
            (
                words.hashes[starts[:, None] + np.arange(len(phrase_hashes))]
                == phrase_hashes
            ).all(axis=1)
        ]
