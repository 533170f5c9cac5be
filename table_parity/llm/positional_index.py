"""A positional inverted index of a corpus, supporting exact phrase queries and phrase queries with slop.

The index is a Parquet table of segments. Each segment covers a few megabytes of documents and stores the positions of
every term in them. As a result, posting lists do not grow with the corpus, and neither building nor searching shuffles
it. Text is split into words on ASCII punctuation, control characters and spaces, with A-Z lowercased. Each word is
identified by a 64-bit hash.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_parity.llm import limits
from table_parity.llm.arrays import (
    find_in_sorted,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    slice_by_weight,
)
from table_parity.llm.cluster import (
    map_chunks,
    distribute_package,
    select_texts,
    materialize_to_parquet,
)
from table_parity.llm.packets import RecordLayout
from table_parity.llm.words import ALPHANUMERIC_LOWER_TABLE, Words
from table_parity.runtime import new_scratch_path

# A term record holds the term's hash and posting count. A gap record holds the delta between consecutive postings.
TERM_LAYOUT = RecordLayout(np.uint64, np.uint32)
GAP_LAYOUT = RecordLayout(np.uint32)

SEGMENTS_SCHEMA = (
    "doc_ids array<long>, n_words array<long>, terms binary, postings binary"
)
MATCHES_SCHEMA = (
    "doc_id long, item_id string, slop long, first_word long, end_word long"
)


class Phrases(NamedTuple):
    """Tokenized query items: words as indices into ``terms``, and each sliding window's item, start and width."""

    item_ids: pa.Array
    terms: np.ndarray
    words: np.ndarray
    items: np.ndarray
    firsts: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "Phrases":
        words = Words.of(items, ALPHANUMERIC_LOWER_TABLE)
        widths = np.minimum(words.counts, width)
        window_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        terms, term_ids = np.unique(words.hashes, return_inverse=True)
        int_columns = (
            term_ids,
            counts_to_group_ids(window_counts),
            concat_ranges(words.offsets[:-1], window_counts),
            np.repeat(widths, window_counts),
        )
        return cls(
            items["item_id"].combine_chunks(),
            terms,
            *(column.astype(np.int32) for column in int_columns),
        )


class PositionalIndex:
    """A positional inverted index stored in ``index_dir``."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self.spark = spark
        self.segments = spark.read.schema(SEGMENTS_SCHEMA).parquet(index_dir)

    @classmethod
    def build(cls, docs: DataFrame, index_dir: str | None = None) -> "PositionalIndex":
        """Index every word of ``docs`` in ``index_dir``, a new path shared by all executors. Rows need a ``doc_id``."""
        index_dir = index_dir or new_scratch_path(docs.sparkSession, "positional-index")
        materialize_to_parquet(
            map_chunks(select_texts(docs), _Segment.encode, SEGMENTS_SCHEMA), index_dir
        )
        return cls(docs.sparkSession, index_dir)

    def documents(self) -> DataFrame:
        """Return the word count ``n_words`` for each ``doc_id``."""
        word_counts = self.segments.selectExpr(
            "inline(arrays_zip(doc_ids, n_words)) AS (doc_id, n_words)"
        )
        return word_counts.groupBy("doc_id").agg(F.max("n_words").alias("n_words"))

    def search(
        self, items: DataFrame, width: int, slops: tuple[int, ...] = (0,)
    ) -> DataFrame:
        """Find occurrences of any ``width`` consecutive words of each item's ``text``, or all words of a shorter item.

        A window matches if, relative to some start position, each word occurs at its expected offset or at most
        ``slop`` words later. Slop 0 is an exact phrase match. Each row contains ``doc_id``, ``item_id`` as a string
        (empty if null), ``slop``, and the matched word range ``[first_word, end_word)``. Ranges may overlap.
        """
        distribute_package(self.spark)
        items = items.selectExpr(
            "coalesce(string(item_id), '') AS item_id", "text"
        ).distinct()
        n_bytes = (
            items.selectExpr("sum(octet_length(item_id) + octet_length(text))").first()[
                0
            ]
            or 1
        )
        n_blocks = math.ceil(n_bytes / limits.PHRASE_BLOCK_BYTES)
        output_dir = new_scratch_path(self.spark, "matches")
        for block in range(n_blocks):
            block_items = items.filter(
                f"text != '' AND pmod(xxhash64(item_id, text), {n_blocks}) = {block}"
            )
            self._search_block(
                Phrases.of(block_items.toArrow(), width), slops, f"{output_dir}/{block}"
            )
        return self.spark.read.schema(MATCHES_SCHEMA).parquet(
            *(f"{output_dir}/{block}" for block in range(n_blocks))
        )

    def _search_block(
        self, phrases: Phrases, slops: tuple[int, ...], output_dir: str
    ) -> None:
        broadcast_phrases = self.spark.sparkContext.broadcast(phrases)

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    yield from _Segment(*row).search(broadcast_phrases.value, slops)

        materialize_to_parquet(
            self.segments.mapInArrow(search_segments, MATCHES_SCHEMA), output_dir
        )
        broadcast_phrases.unpersist()


class _Segment:
    """Postings for a batch of documents, encoded as ``term << 32 | position`` with segment-wide word positions."""

    def __init__(
        self,
        doc_ids: pa.ListScalar,
        n_words: pa.ListScalar,
        terms: pa.Scalar,
        postings: pa.Scalar,
    ):
        self._doc_ids = doc_ids.values.to_numpy()
        self._doc_starts = counts_to_offsets(n_words.values.to_numpy())
        self._terms, counts = TERM_LAYOUT.unpack([terms.as_py()])
        self._counts = counts.astype(np.int64)
        self._starts = counts_to_offsets(counts)[:-1]
        cumulative_gaps = counts_to_offsets(*GAP_LAYOUT.unpack([postings.as_py()]))
        self._postings = cumulative_gaps[1:] + np.repeat(
            (np.arange(len(counts)) << 32) - cumulative_gaps[self._starts], counts
        )

    @staticmethod
    def encode(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(chunk, ALPHANUMERIC_LOWER_TABLE)
        terms, term_ids, counts = np.unique(
            words.hashes, return_inverse=True, return_counts=True
        )
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype(np.uint32)
        gaps = np.diff(positions, prepend=np.uint32(0))
        starts = counts_to_offsets(counts)[:-1]
        gaps[starts] = positions[starts]
        list_columns = [
            pa.array([values], pa.list_(pa.int64()))
            for values in (chunk["doc_id"].to_numpy(), words.counts)
        ]
        binary_columns = [
            pa.array([payload])
            for payload in (TERM_LAYOUT.pack(terms, counts), GAP_LAYOUT.pack(gaps))
        ]
        return pa.record_batch(
            [*list_columns, *binary_columns],
            ["doc_ids", "n_words", "terms", "postings"],
        )

    def search(
        self, phrases: Phrases, slops: tuple[int, ...]
    ) -> Iterator[pa.RecordBatch]:
        term_ids = find_in_sorted(self._terms, phrases.terms)[phrases.words]
        cumulative_missing = counts_to_offsets(term_ids < 0)
        candidate_windows = np.flatnonzero(
            cumulative_missing[phrases.firsts + phrases.widths]
            == cumulative_missing[phrases.firsts]
        )
        for window_slice in slice_by_weight(
            phrases.widths[candidate_windows], limits.MAX_CANDIDATE_PAIRS
        ):
            windows = candidate_windows[window_slice]
            window_starts = phrases.firsts[windows, None]
            widths = phrases.widths[windows, None]
            # Pad shorter windows by repeating their last word.
            offsets = np.minimum(np.arange(widths.max()), widths - 1)
            offsets = np.take_along_axis(
                offsets,
                np.argsort(self._counts[term_ids[window_starts + offsets]]),
                axis=1,
            )
            terms_by_frequency = term_ids[window_starts + offsets]
            for slop in slops:
                for batch_slice in slice_by_weight(
                    self._counts[terms_by_frequency[:, 0]] * (slop + 1),
                    limits.MAX_CANDIDATE_PAIRS,
                ):
                    matched_windows, *spans = self._intersect(
                        terms_by_frequency[batch_slice], offsets[batch_slice], slop
                    )
                    if len(matched_windows):
                        yield self._report(
                            phrases.item_ids,
                            phrases.items[windows[batch_slice][matched_windows]],
                            *spans,
                            slop,
                        )

    def _intersect(
        self, term_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> np.ndarray:
        """Intersect posting lists and return the window, document, and first and last word positions of each match.

        Each row of ``term_ids`` must list its rarest term first. That term's postings, minus its offset, give the
        candidate start positions. Each subsequent term filters the candidates.
        """
        counts = self._counts[term_ids[:, 0]]
        anchors = (
            self._postings[concat_ranges(self._starts[term_ids[:, 0]], counts)]
            & 0xFFFFFFFF
        )
        windows, doc_indices = (
            counts_to_group_ids(counts),
            np.searchsorted(self._doc_starts, anchors, "right") - 1,
        )
        starts = anchors - offsets[windows, 0]
        empty_span = (starts + (1 << 32), -anchors)
        candidates = np.hstack(
            [
                [starts - shift, windows, doc_indices, *empty_span]
                for shift in range(slop + 1)
            ]
        )
        for rank in range(term_ids.shape[1]):
            starts, windows, doc_indices, first_pos, last_pos = candidates
            expected_pos = starts + offsets[windows, rank]
            term_prefix = term_ids[windows, rank] << 32
            min_pos = np.maximum(expected_pos, self._doc_starts[doc_indices])
            max_pos = np.minimum(
                expected_pos + slop, self._doc_starts[doc_indices + 1] - 1
            )
            found_pos = (
                self._postings.take(
                    np.searchsorted(self._postings, term_prefix + min_pos), mode="clip"
                )
                - term_prefix
            )
            np.minimum(first_pos, found_pos, out=first_pos)
            np.maximum(last_pos, found_pos, out=last_pos)
            candidates = candidates[:, (min_pos <= found_pos) & (found_pos <= max_pos)]
        return candidates[1:]

    def _report(
        self,
        item_ids: pa.Array,
        item_indices: np.ndarray,
        doc_indices: np.ndarray,
        first_pos: np.ndarray,
        last_pos: np.ndarray,
        slop: int,
    ) -> pa.RecordBatch:
        """Convert matches to ``MATCHES_SCHEMA`` rows, merging overlapping spans of the same item."""
        item_prefix = item_indices.astype(np.int64) << 32
        order = np.argsort(item_prefix + first_pos)
        running_max_end = np.maximum.accumulate((item_prefix + last_pos)[order])
        group_starts = np.flatnonzero(
            np.concatenate(
                [[True], (item_prefix + first_pos)[order][1:] > running_max_end[:-1]]
            )
        )
        first_matches = order[group_starts]
        last_pos = np.maximum.reduceat(last_pos[order], group_starts)
        doc_starts = self._doc_starts[doc_indices[first_matches]]
        columns = {
            "doc_id": self._doc_ids[doc_indices[first_matches]],
            "item_id": item_ids.take(item_indices[first_matches]),
            "slop": np.full(len(first_matches), slop),
            "first_word": first_pos[first_matches] - doc_starts,
            "end_word": last_pos + 1 - doc_starts,
        }
        return pa.record_batch(columns)
