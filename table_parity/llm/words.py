"""Vectorized tokenization and hashing of words and n-grams, without allocating a Python object per word."""

import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from table_parity.llm import limits
from table_parity.llm.arrays import (
    sliding_uint64_view,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    slice_by_weight,
)

SPACE = ord(" ")
LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
LONG_WORD_BYTES = 48

# Odd, random-looking constants: the multiplier that mixes a word's length into its hash, and two rolling hash bases.
LENGTH_FACTOR = 0x9E3779B97F4A7C15
ROLLING_BASES = (0xD1342543DE82EF95, 0xFF51AFD7ED558CCD)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    upper, lower = (
        (string.ascii_uppercase, string.ascii_lowercase) if fold_case else ("", "")
    )
    return bytes.maketrans(
        (separators + upper).encode(), (" " * len(separators) + lower).encode()
    )


# Tokenization rules: split on ASCII whitespace, or on any non-alphanumeric ASCII character.
WHITESPACE_TABLE = _build_translation_table(string.whitespace, fold_case=False)
WHITESPACE_LOWER_TABLE = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC_LOWER_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``batches`` in chunks bounded by the byte size of ``text``. Individual texts are never split."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(text_sizes, limits.CHUNK_BYTES):
            yield batch[row_slice]


def encode_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Encode each text as UTF-8, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full span. ``data`` must have eight bytes of padding after the last span."""
    uint64_view = sliding_uint64_view(data)
    prefixes = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.view(np.uint64) * LENGTH_FACTOR)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                uint64_view[starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index, start, length in zip(
        pending, starts[pending], lengths[pending], strict=True
    ):
        hashes[index] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    def __init__(self, texts: Sequence[bytes], rule: bytes):
        self.texts = texts
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(rule)
        self.text_starts = 1 + counts_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )
        in_word = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, rule: bytes) -> "Words":
        return cls(encode_texts(batch["text"]), rule)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_group_ids(self.counts)

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes of each word. The results differ from whole-word hashes."""
        return (
            hash_spans(self.data, self.starts, np.minimum(self.lengths, prefix_length))
            + prefix_length
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every n-gram of ``width`` words within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return counts_to_group_ids(window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def rolling_hashes(
        self,
        start_indices: np.ndarray,
        widths: np.ndarray | int,
        base: int = ROLLING_BASES[0],
    ) -> np.ndarray:
        """Hash the n-gram of ``widths`` words at each of ``start_indices``. The cost is independent of the width."""
        powers = np.cumprod(np.full(len(self.hashes), base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self.hashes), pow(base, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * powers, out=prefix_sums[1:])
        return mix64(
            (prefix_sums[start_indices + widths] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )
