"""Exact per-document token counts that run the tokenizer only on rare pre-tokens.

Texts are split into pre-tokens at boundaries that no token can span, so a text's token count is the sum over its
pre-tokens. Counts for frequent pre-tokens are broadcast in a compact hash table. The rest are looked up in a
per-worker cache, and only cache misses are encoded. Counting happens during the scan; no pre-tokens are shuffled.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame

from table_parity.llm.arrays import HashTable, counts_to_offsets
from table_parity.llm.cluster import map_chunks, distribute_package
from table_parity.llm.words import SPACE, iter_chunks, hash_spans, encode_texts

TABLE_ENTRIES = 1 << 18
SAMPLE_DOCS = 16_000
SAMPLE_TASKS = 8
CACHE_ENTRIES = 400_000
MAX_CACHE_KEY_BYTES = 64


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_entries: int = TABLE_ENTRIES,
    sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full ``text``, without adding special tokens.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a byte-level BPE ``.json``; relative paths are resolved against
    ``TOKENIZER_DIR``. The lookup table holds the ``table_entries`` most frequent pre-tokens in a sample of about
    ``sample_docs`` documents; both settings only affect performance. Null and empty texts have zero bytes and tokens.
    Duplicate rows and rows with a null id are counted like any other, and other columns are ignored.
    """
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
    sc = docs.sparkSession.sparkContext
    model_bc = sc.broadcast((path.suffix, path.read_bytes()))
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    table_bc = sc.broadcast(
        _build_token_count_table(texts, model_bc, table_entries, sample_docs)
    )

    def count_chunk_tokens(chunk: pa.RecordBatch) -> pa.RecordBatch:
        encoder = _get_encoder(*model_bc.value)
        text_bytes = encode_texts(chunk["text"])
        pre_tokens, text_offsets = encoder.split(text_bytes)
        counts = table_bc.value.get(_hashes(pre_tokens)).astype(np.int64)
        miss_indices = np.flatnonzero(counts == 0)
        misses = pre_tokens.take(miss_indices).dictionary_encode()
        counts[miss_indices] = encoder.cached_counts(misses.dictionary.to_pylist())[
            misses.indices.to_numpy()
        ]
        n_bytes = pa.array(map(len, text_bytes), pa.int64())
        n_tokens = np.diff(counts_to_offsets(counts)[text_offsets])
        return pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
        )

    return map_chunks(
        texts, count_chunk_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


class _SentencePieceTokenizer:
    """Wraps a SentencePiece model. It must add a prefix space, do no other normalization and never merge words."""

    MARK = "▁"
    cuts_after = np.arange(256) != SPACE

    def __init__(self, model_bytes: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        probe = " Aﬁ  é\t\n  "
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        preserves_text = self._model.normalize(probe) == f" {probe}".replace(
            " ", self.MARK
        )
        if not preserves_text or any(
            re.search(f"[^{self.MARK}]{self.MARK}", piece) for piece in pieces
        ):
            raise ValueError(
                "This model rewrites text or joins words, so its texts cannot be counted word by word"
            )
        self._lone_space = len(self._model.encode("a ")) - len(self._model.encode("a"))

    def prepare(self, text: bytes) -> bytes:
        return text and b" " + text.replace(self.MARK.encode(), b" ")

    def counts(self, pre_tokens: Sequence[bytes]) -> list[int]:
        """Count tokens per pre-token. The model re-adds the stripped leading space, unless nothing else remains."""
        encoded = self._model.encode(
            [pre_token[1:] for pre_token in pre_tokens], num_threads=1
        )
        return [len(ids) or self._lone_space for ids in encoded]


class _ByteLevelTokenizer:
    """Wraps a byte-level BPE model, whose pre-tokenizer always splits between a visible ASCII character and a space."""

    cuts_after = (np.arange(256) > SPACE) & (np.arange(256) < 127)

    def __init__(self, model_bytes: bytes):
        config = json.loads(model_bytes)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        spans_spaces = any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        if (
            not is_standard_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or spans_spaces
        ):
            raise ValueError(
                "This model rewrites text or joins words, so its texts cannot be counted word by word"
            )
        self._model = tokenizers.Tokenizer.from_buffer(model_bytes)
        self._model.no_truncation()
        self._model.no_padding()

    def prepare(self, text: bytes) -> bytes:
        return text

    def counts(self, pre_tokens: Sequence[bytes]) -> list[int]:
        texts = (pre_token.decode(errors="replace") for pre_token in pre_tokens)
        return [
            len(self._model.encode(text, add_special_tokens=False)) for text in texts
        ]


class _CachingEncoder:
    """A tokenizer with a token count cache that evicts the oldest half of its entries when full."""

    def __init__(self, model: _SentencePieceTokenizer | _ByteLevelTokenizer):
        self.model, self._cache = model, {}

    def split(self, texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` into a flat array of pre-tokens, and return it with each text's offset into that array."""
        texts = [self.model.prepare(text) for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = counts_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(data) + 1, bool)
        before_spaces = np.flatnonzero(data[1:] == SPACE)
        is_boundary[before_spaces + 1] = self.model.cuts_after[data[before_spaces]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ), np.searchsorted(boundaries, text_starts)

    def cached_counts(self, pre_tokens: list[bytes]) -> np.ndarray:
        counts = np.array(
            [self._cache.get(pre_token, 0) for pre_token in pre_tokens], np.int64
        )
        misses = [pre_tokens[i] for i in np.flatnonzero(counts == 0).tolist()]
        counts[counts == 0] = miss_counts = self.model.counts(misses)
        if len(self._cache) >= CACHE_ENTRIES:
            self._cache = dict(islice(self._cache.items(), len(self._cache) // 2, None))
        self._cache.update(
            entry
            for entry in zip(misses, miss_counts, strict=True)
            if len(entry[0]) <= MAX_CACHE_KEY_BYTES
        )
        return counts


@lru_cache(maxsize=2)
def _get_encoder(suffix: str, model_bytes: bytes) -> _CachingEncoder:
    """Return the per-process encoder, which is reused across tasks along with its cache."""
    return _CachingEncoder(
        _ByteLevelTokenizer(model_bytes)
        if suffix == ".json"
        else _SentencePieceTokenizer(model_bytes)
    )


def _hashes(pre_tokens: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(pre_tokens).to_numpy().astype(np.int64)
    data = b"".join([pre_tokens.buffers()[2] or b"", bytes(8)])
    return hash_spans(data, counts_to_offsets(lengths)[:-1], lengths)


def _build_token_count_table(
    texts: DataFrame, model_bc: Broadcast, max_entries: int, sample_docs: int
) -> HashTable:
    """Map a sample's most frequent pre-tokens to token counts. Each task emits at most ``max_entries`` candidates."""
    encoder = _get_encoder(*model_bc.value)
    schema = pa.schema({"pre_token": pa.binary(), "n": pa.int64()})

    def select_most_frequent(counts: pa.Table) -> pa.Table:
        totals = counts.group_by("pre_token", use_threads=False).aggregate(
            [("n", "sum")]
        )
        return totals.rename_columns(schema.names).sort_by([("n", "descending")])[
            :max_entries
        ]

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = schema.empty_table()
        for chunk in iter_chunks(batches):
            pre_tokens, _ = _get_encoder(*model_bc.value).split(
                encode_texts(chunk["text"])
            )
            cacheable = pre_tokens.filter(
                pc.less_equal(pc.binary_length(pre_tokens), MAX_CACHE_KEY_BYTES)
            )
            top_k = select_most_frequent(
                pa.concat_tables(
                    [top_k, pa.table(cacheable.value_counts().flatten(), schema=schema)]
                )
            )
        yield from top_k.to_batches()

    distribute_package(texts.sparkSession)
    sample = texts.select("text").sample(
        min(1.0, sample_docs / max(texts.count(), 1)), seed=0
    )
    candidates = (
        sample.repartition(SAMPLE_TASKS)
        .mapInArrow(find_candidates, "pre_token binary, n long")
        .toArrow()
    )
    frequent = select_most_frequent(candidates)["pre_token"].to_pylist()
    return HashTable.of(
        _hashes(pa.array(frequent, pa.binary())),
        np.array(encoder.model.counts(frequent), np.uint8),
    )
