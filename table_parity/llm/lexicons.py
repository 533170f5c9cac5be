"""Toxicity lexicons: English seed lists, plus lexicons induced from labelled texts in any language."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.llm.arrays import HashTable, mix64
from table_parity.llm.cluster import Scratch, join_on_doc_id, map_chunks
from table_parity.llm.label_model import UNKNOWN
from table_parity.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from table_parity.operators.joins import join_aggregated

# Common abusive English terms, by category.
SEED_LEXICONS = {
    "insults": "bastard clown coward cretin dumbass fool freak idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless disgusting dumb filthy garbage pathetic scum stupid trash ugly useless vermin worthless",
    "profanity": "asshole bitch bullshit crap damn fuck fucked fucking piss shit",
    "violence": "behead butcher choke exterminate kill lynch murder slaughter stab strangle",
}

# A cue is a whole word or a fixed-length byte prefix (stem). Stems cover inflections missing from the labelled data.
STEM_BYTES = (4, 5, 7)
CUE_KINDS = ("words", *(f"stems_{size}" for size in STEM_BYTES))

# (minimum support, minimum lift) per induced lexicon. Support is a cue's weighted count in toxic texts, and lift is
# the ratio of its rates in toxic and clean texts. Each text's contribution to a cue's count is capped.
GRADE_THRESHOLDS = {"common": (11.5, 10), "likely": (6.5, 30), "sure": (15.5, 150)}
MAX_COUNT_PER_TEXT = 4
INDUCED_LEXICON_NAMES = tuple(
    f"{grade}_{kind}" for kind in CUE_KINDS for grade in GRADE_THRESHOLDS
)

NUM_MINHASHES = 5
LABELS = (UNKNOWN, 0, 1)


def hash_cues(words: Words) -> list[np.ndarray]:
    """Return one array of per-word cue hashes for each of ``CUE_KINDS``."""
    return [words.hashes, *map(words.stem_hashes, STEM_BYTES)]


@dataclass(frozen=True)
class Lexicons:
    """Named sets of cues. ``members[entry, label + 1]`` is a bitmask of the lexicons containing an entry of ``table``.

    Labelled texts are matched against leave-one-out lexicons. Otherwise a text's own words would leak its label and
    make the induced lexicons look more accurate than they are.
    """

    names: tuple[str, ...]
    table: HashTable
    members: np.ndarray

    @classmethod
    def induce(
        cls, labelled_docs: DataFrame, seeds: Mapping[str, str], scratch: Scratch
    ) -> "Lexicons":
        """Induce lexicons from a bounded sample of ``doc_id``, ``text`` and ``label`` rows, and add the ``seeds``."""
        weighted_docs = join_on_doc_id(
            labelled_docs,
            scratch.table(_compute_duplicate_weights(labelled_docs)),
            "inner",
        )
        partial_counts = map_chunks(
            weighted_docs,
            _count_cues,
            "kind long, cue long, clean double, toxic double",
        )
        cue_counts = partial_counts.groupBy("kind", "cue").agg(
            *(F.round(F.sum(name), 6).alias(name) for name in ("clean", "toxic"))
        )
        cue_counts = scratch.table(cue_counts)
        odds = (
            cue_counts.selectExpr("try_divide(sum(toxic), sum(clean))").first()[0]
            or 0.0
        )
        min_support, min_lift = map(min, zip(*GRADE_THRESHOLDS.values(), strict=True))
        candidates = cue_counts.filter(
            f"toxic >= {min_support} AND toxic >= clean * {odds * min_lift / 2} AND {odds} > 0"
        )
        return cls._of(candidates.toArrow(), odds, seeds)

    @classmethod
    def _of(
        cls, cue_counts: pa.Table, odds: float, seeds: Mapping[str, str]
    ) -> "Lexicons":
        kinds, cues, clean_counts, toxic_counts = (
            column.to_numpy() for column in cue_counts.columns
        )
        masks_by_label = [
            _grade_cues(
                kinds,
                odds * (clean_counts - (label == 0)),
                toxic_counts - MAX_COUNT_PER_TEXT * (label == 1),
            )
            for label in LABELS
        ]
        keys = [cues.view(np.uint64)]
        masks = [np.stack(masks_by_label, axis=1)]
        for bit, terms in enumerate(seeds.values(), len(INDUCED_LEXICON_NAMES)):
            keys.append(hash_words(terms))
            masks.append(np.full((len(keys[-1]), len(LABELS)), 1 << bit))
        unique_keys, entries = np.unique(np.concatenate(keys), return_inverse=True)
        merged_masks = np.zeros((len(unique_keys) + 1, len(LABELS)), np.int64)
        np.bitwise_or.at(merged_masks, entries + 1, np.concatenate(masks))
        return cls(
            (*INDUCED_LEXICON_NAMES, *seeds),
            HashTable.of(unique_keys, np.arange(1, len(merged_masks), dtype=np.int32)),
            merged_masks,
        )

    def find(
        self, words: Words, cues: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and lexicon bitmasks of the words in any lexicon. ``labels`` has one label per text."""
        masks = np.zeros(len(words.starts), np.int64)
        for hashes in cues:
            entries = self.table.get(hashes)
            matched = np.flatnonzero(entries)
            masks[matched] |= self.members[
                entries[matched], labels[words.owners[matched]] + 1
            ]
        hits = np.flatnonzero(masks)
        return hits, masks[hits]


def hash_words(text: str) -> np.ndarray:
    return Words([text.encode()], ALPHANUMERIC_LOWER_TABLE).hashes


def _grade_cues(
    kinds: np.ndarray, expected_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return each cue's induced-lexicon bitmask. ``expected_counts`` are the toxic counts implied by the clean rate."""
    masks = np.zeros(len(kinds), np.int64)
    for grade, (min_support, min_lift) in enumerate(GRADE_THRESHOLDS.values()):
        is_member = (toxic_counts >= min_support) & (
            toxic_counts >= min_lift * expected_counts
        )
        masks |= is_member << (len(GRADE_THRESHOLDS) * kinds + grade)
    return masks


def _compute_duplicate_weights(labelled_docs: DataFrame) -> DataFrame:
    """Return a ``weight`` per text such that each group of near-duplicates counts about once.

    Without this, every word of a heavily duplicated toxic text would look toxic.
    """

    def compute_minhashes(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(chunk, ALPHANUMERIC_LOWER_TABLE)
        non_empty = np.flatnonzero(words.counts)
        widths = np.minimum(
            words.offsets[words.owners + 1] - np.arange(len(words.starts)), 4
        )
        shingles = words.rolling_hashes(np.arange(len(words.starts)), widths)
        minhashes = [
            np.minimum.reduceat(mix64(shingles + seed), words.offsets[non_empty])
            for seed in range(NUM_MINHASHES)
        ]
        doc_ids = np.tile(chunk["doc_id"].to_numpy()[non_empty], NUM_MINHASHES)
        return pa.record_batch(
            {"doc_id": doc_ids, "least": np.concatenate(minhashes).view(np.int64)}
        )

    signatures = map_chunks(labelled_docs, compute_minhashes, "doc_id long, least long")
    collision_counts = join_aggregated(
        signatures, signatures.groupBy("least").count(), ["least"]
    )
    return collision_counts.groupBy("doc_id").agg(
        (1 / F.median("count")).alias("weight")
    )


def _count_cues(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Return the weighted count of each cue in clean and in toxic texts."""
    words = Words.of(chunk, ALPHANUMERIC_LOWER_TABLE)
    batches = []
    labels = chunk["label"].to_numpy()
    weights = chunk["weight"].to_numpy()
    for kind, hashes in enumerate(hash_cues(words)):
        cues, cue_indices = np.unique(hashes, return_inverse=True)
        pair_keys, pair_counts = np.unique(
            cue_indices * len(chunk) + words.owners, return_counts=True
        )
        cue_indices, text_indices = np.divmod(pair_keys, len(chunk))
        support = weights[text_indices] * np.minimum(pair_counts, MAX_COUNT_PER_TEXT)
        clean_counts, toxic_counts = (
            np.bincount(2 * cue_indices + labels[text_indices], support, 2 * len(cues))
            .reshape(-1, 2)
            .T.astype(float)
        )
        columns = {
            "kind": np.full(len(cues), kind),
            "cue": cues.view(np.int64),
            "clean": clean_counts,
            "toxic": toxic_counts,
        }
        batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)
