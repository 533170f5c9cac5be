"""Exact substring deduplication: remove passages that occur in an earlier document, using fixed-size anchor blocks.

Each document is split into blocks of half the minimum match length, so every match of that length contains a full
block of its source. The blocks are indexed and probed with a sliding window of the same size at every word. Each hit
is then extended left and right into all windows of the minimum length that contain it. An anchor can have any number
of hits, so extensions are not compared pairwise: they are grouped by a 128-bit fingerprint, and those that are
consecutive in both documents are merged into maximal matches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from table_parity.llm.arrays import HashTable, mix64, find_duplicates, find_runs
from table_parity.llm.cluster import (
    Scratch,
    join_on_doc_id,
    map_chunks,
    select_texts,
    materialize_to_scratch,
)
from table_parity.llm.packets import (
    PACKET_SCHEMA,
    RecordLayout,
    compute_num_buckets,
    group_by_bucket,
    coalesce_batches,
)
from table_parity.llm.words import ROLLING_BASES, WHITESPACE_TABLE, Words
from table_parity.operators.joins import union_all

MIN_WORDS = 50
# A text has at most one word per two bytes, so a bucket sized with this estimate is at most 3x its target size.
BYTES_PER_WORD = 6

# Fields: truncated window hash, doc_id, start position in words, role.
WINDOW_LAYOUT = RecordLayout(np.uint32, np.int64, np.uint32, np.uint8)
PROBE, BLOCK, KNOWN_HIT = range(3)

# Fields: fingerprint (high, low), doc_id and word position of its first known occurrence, doc_id of its last.
OCCURRENCE_LAYOUT = RecordLayout(np.int64, np.int64, np.int64, np.int64, np.int64)

EXTENSIONS_SCHEMA = "high long, low long, doc_id long, first_word long"
SOURCES_SCHEMA = "high long, low long, source_doc_id long, source_word long"


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` and add ``n_words`` and ``n_removed`` count columns.

    Each word is removed along with its trailing whitespace; the rest of the text is unchanged. No rows are dropped,
    null texts stay null, and rows with a null ``doc_id`` are unchanged. Other columns pass through, except that
    existing ``n_words`` and ``n_removed`` columns are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    removals = materialize_to_scratch(
        _group_spans_by_document(find_repeated_passages(docs, min_words)), "removals"
    )
    aliases = [
        name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    docs_with_spans = join_on_doc_id(docs.toDF(*aliases), removals).select(
        *aliases, "spans"
    )
    schema = (
        StructType(docs_with_spans.schema.fields[:-1])
        .add("n_words", "long")
        .add("n_removed", "long")
    )
    return map_chunks(docs_with_spans, _remove_spans, schema).toDF(
        *docs.columns, "n_words", "n_removed"
    )


def find_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find passages of at least ``min_words`` words that also occur in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. The output columns are ``doc_id``,
    ``first_word``, ``n_words``, ``source_doc_id`` and ``source_word``. A passage extends as long as its source is the
    first occurrence of each ``min_words``-word window, so passages can overlap. Repeats within a document are ignored.

    Duplicate rows are treated as one document and do not match each other. Rows with a null id or text are skipped.
    """
    texts = select_texts(docs)
    block = (min_words + 1) // 2
    with Scratch(docs.sparkSession, "anchors") as scratch:
        hits = join_on_doc_id(
            texts,
            scratch.table(_group_spans_by_document(_find_anchor_hits(texts, block))),
            "inner",
        )
        extensions = scratch.table(
            map_chunks(hits, partial(_extend_hits, block, min_words), EXTENSIONS_SCHEMA)
        )
        sources = scratch.table(_find_first_occurrences(extensions))
        # This is the largest shuffle. Joining half of the fingerprints at a time halves its peak disk usage.
        matches = union_all(
            scratch.table(_find_duplicate_extensions(extensions, sources, predicate))
            for predicate in ("high < 0", "high >= 0")
        )
        return materialize_to_scratch(
            _merge_adjacent_matches(matches, min_words), "repeated-passages"
        )


def _find_anchor_hits(texts: DataFrame, block: int) -> DataFrame:
    """Return runs of start positions of the windows that match a block elsewhere, and of the blocks they match.

    Only a truncated hash is shuffled, and a window that a task sees twice is marked as a hit immediately, which keeps
    common passages out of the shuffle. Both can cause false positives but no false negatives. The texts are sorted so
    that a retried task produces the same chunks.
    """
    n_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    n_buckets = compute_num_buckets(texts.sparkSession, n_bytes // BYTES_PER_WORD)

    def pack_windows(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(chunk, WHITESPACE_TABLE)
        row_indices, window_starts = words.windows(block)
        hashes = words.rolling_hashes(window_starts, block)
        positions = window_starts - words.offsets[row_indices]
        doc_ids = chunk["doc_id"].to_numpy()[row_indices]
        is_duplicate, representatives = find_duplicates(hashes)
        roles = np.full(len(hashes), PROBE, np.uint8)
        roles[representatives[positions % block == 0]] = BLOCK
        unique_indices = np.flatnonzero(representatives == np.arange(len(hashes)))
        hit_indices = np.flatnonzero(is_duplicate)
        records = [
            column[unique_indices] for column in (hashes, doc_ids, positions, roles)
        ]
        probe_packets = WINDOW_LAYOUT.packets((records[0] >> 32) % n_buckets, *records)
        hit_buckets = mix64(doc_ids[hit_indices].view(np.uint64)) % n_buckets
        zeros = np.zeros(len(hit_indices), np.uint8)
        hit_packets = WINDOW_LAYOUT.packets(
            hit_buckets,
            zeros,
            doc_ids[hit_indices],
            positions[hit_indices],
            zeros + KNOWN_HIT,
        )
        return pa.concat_batches([probe_packets, hit_packets])

    def probe_blocks(packets: pa.Table) -> pa.Table:
        keys, doc_ids, positions, roles = WINDOW_LAYOUT.unpack(
            packets["payload"].to_pylist()
        )
        keys = keys.astype(np.uint64)
        block_keys = np.sort(keys[roles == BLOCK])
        block_keys = block_keys[find_runs(block_keys)[0]]
        anchor_ids = HashTable.of(block_keys, np.arange(1, len(block_keys) + 1)).get(
            keys
        )
        is_hit = (roles == KNOWN_HIT) | (
            (anchor_ids > 0) & (np.bincount(anchor_ids)[anchor_ids] > 1)
        )
        doc_ids = doc_ids[is_hit]
        positions = positions[is_hit].astype(np.int64)
        starts, lengths = find_runs(doc_ids, positions - np.arange(len(positions)))
        return pa.table(
            {
                "doc_id": doc_ids[starts],
                "first_word": positions[starts],
                "n_words": lengths,
            }
        )

    windows = map_chunks(
        texts.sortWithinPartitions("doc_id"), pack_windows, PACKET_SCHEMA
    )
    return group_by_bucket(windows, n_buckets).applyInArrow(
        probe_blocks, "doc_id long, first_word long, n_words long"
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans, packed into one long each. A document has no more spans than words."""
    return spans.groupBy("doc_id").agg(
        F.collect_set(F.expr("shiftleft(first_word, 32) + n_words")).alias("spans")
    )


def _build_coverage_mask(
    words: Words, spans: pa.ListArray, reach_back: int = 0, spare: int = 0
) -> np.ndarray:
    """Flag words in ``spans`` or up to ``reach_back`` words before one, excluding each text's last ``spare`` words."""
    row_indices = spans.value_parent_indices().to_numpy()
    packed_spans = spans.flatten().to_numpy()
    span_starts = words.offsets[row_indices] + (packed_spans >> 32)
    text_starts = words.offsets[row_indices]
    starts = np.maximum(span_starts - reach_back, text_starts)
    stops = np.minimum(
        span_starts + (packed_spans & 0xFFFFFFFF),
        words.offsets[row_indices + 1] - spare,
    )
    start_counts, stop_counts = (
        np.bincount(bounds[starts < stops], minlength=len(words.starts) + 1)
        for bounds in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:-1] > 0


def _extend_hits(block: int, min_words: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Fingerprint every ``min_words``-word window that contains a hit. A window with several hits is emitted once."""
    words = Words.of(chunk, WHITESPACE_TABLE)
    window_starts = np.flatnonzero(
        _build_coverage_mask(
            words, chunk["spans"], reach_back=min_words - block, spare=min_words - 1
        )
    )
    high, low = (
        words.rolling_hashes(window_starts, min_words, base).view(np.int64)
        for base in ROLLING_BASES
    )
    row_indices = words.owners[window_starts]
    doc_ids = chunk["doc_id"].to_numpy()[row_indices]
    positions = window_starts - words.offsets[row_indices]
    return pa.record_batch(
        {"high": high, "low": low, "doc_id": doc_ids, "first_word": positions}
    )


def _find_first_occurrences(extensions: DataFrame) -> DataFrame:
    """Find the first occurrence of each extension shared by several documents, pre-aggregating before the shuffle."""
    n_buckets = compute_num_buckets(extensions.sparkSession, extensions.count())

    def pack_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            high, low, doc_ids, positions = (
                column.to_numpy() for column in batch.columns
            )
            occurrences = _merge_occurrences(high, low, doc_ids, positions, doc_ids)
            yield OCCURRENCE_LAYOUT.packets(occurrences[0] % n_buckets, *occurrences)

    def find_sources(packets: pa.Table) -> pa.Table:
        high, low, doc_ids, positions, last_ids = _merge_occurrences(
            *OCCURRENCE_LAYOUT.unpack(packets["payload"].to_pylist())
        )
        sources = pa.table(
            {
                "high": high,
                "low": low,
                "source_doc_id": doc_ids,
                "source_word": positions,
            }
        )
        return sources.filter(last_ids > doc_ids)

    return group_by_bucket(
        extensions.mapInArrow(pack_occurrences, PACKET_SCHEMA), n_buckets
    ).applyInArrow(find_sources, SOURCES_SCHEMA)


def _merge_occurrences(*columns: np.ndarray) -> list[np.ndarray]:
    """Reduce ``OCCURRENCE_LAYOUT`` records to one per fingerprint."""
    order = np.lexsort(columns[:2])
    high, low, doc_ids, positions, last_ids = (column[order] for column in columns)
    starts, lengths = find_runs(high, low)
    first_ids = np.minimum.reduceat(doc_ids, starts)
    positions[doc_ids != np.repeat(first_ids, lengths)] = np.iinfo(np.int64).max
    first_positions = np.minimum.reduceat(positions, starts)
    last_ids = np.maximum.reduceat(last_ids, starts)
    return [high[starts], low[starts], first_ids, first_positions, last_ids]


def _find_duplicate_extensions(
    extensions: DataFrame, sources: DataFrame, predicate: str
) -> DataFrame:
    """Join extensions to their source in an earlier document, for the fingerprints that satisfy ``predicate``."""
    joined = extensions.filter(predicate).join(
        sources.filter(predicate), ["high", "low"]
    )
    return joined.filter("doc_id > source_doc_id").drop("high", "low")


def _merge_adjacent_matches(matches: DataFrame, min_words: int) -> DataFrame:
    """Merge matches that start at consecutive words in both the document and its source (gaps and islands)."""
    alignment_keys = ("doc_id", "source_doc_id", "shift")
    matches = matches.selectExpr(
        "doc_id", "source_doc_id", "source_word - first_word AS shift", "first_word"
    )
    chain_id = F.expr(
        f"first_word - dense_rank() OVER (PARTITION BY {', '.join(alignment_keys)} ORDER BY first_word)"
    )
    chains = matches.withColumn("chain", chain_id).groupBy(*alignment_keys, "chain")
    chains = chains.agg(
        F.expr("min(first_word) AS first_word"), F.expr("max(first_word) AS last_start")
    )
    return chains.selectExpr(
        "doc_id",
        "first_word",
        f"last_start - first_word + {min_words} AS n_words",
        "source_doc_id",
        "first_word + shift AS source_word",
    )


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.of(chunk, WHITESPACE_TABLE)
    removed = np.flatnonzero(_build_coverage_mask(words, chunk["spans"]))
    row_indices = words.owners[removed]
    starts, lengths = find_runs(row_indices, removed - np.arange(len(removed)))
    end_offsets = np.append(words.starts, len(words.data))[removed[starts] + lengths]
    retained_bounds = {}
    for row, *bounds in zip(
        row_indices[starts], words.starts[removed[starts]], end_offsets, strict=True
    ):
        retained_bounds.setdefault(row, [0]).extend(
            offset - words.text_starts[row] for offset in bounds
        )
    texts = list(words.texts)
    for row, bounds in retained_bounds.items():
        texts[row] = b"".join(
            texts[row][start:stop]
            for start, stop in zip(bounds[::2], [*bounds[1::2], None], strict=True)
        )
    is_null = chunk["text"].is_null().to_numpy(zero_copy_only=False)
    deduped_texts = (
        pa.array(texts, pa.binary(), mask=is_null)
        .view(pa.string())
        .cast(chunk["text"].type)
    )
    chunk = chunk.set_column(
        chunk.schema.get_field_index("text"), "text", deduped_texts
    ).drop_columns("spans")
    n_removed = np.bincount(row_indices, minlength=len(chunk))
    return chunk.append_column("n_words", pa.array(words.counts)).append_column(
        "n_removed", pa.array(n_removed)
    )
