"""Exact word counts for a corpus, and word ids that each task can compute independently.

The most frequent words get small ids, which compress well, from a lookup table. Any other word uses its 64-bit hash
as its id. This bounds the size of the table that each task holds, and that size does not affect results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.llm.arrays import HashTable
from table_parity.llm.cluster import Scratch, map_chunks, materialize_to_parquet
from table_parity.llm.ngram_trie import (
    SMALL_ID_LIMIT,
    is_hashed,
    load_arrays,
    save_arrays,
)
from table_parity.llm.words import WHITESPACE_LOWER_TABLE, Words

START, END, FIRST_WORD = range(3)
MAX_VOCABULARY_SIZE = SMALL_ID_LIMIT - FIRST_WORD

WORD_COUNTS_SCHEMA = "word long, n long"


class Vocabulary:
    """Maps words to ids. ``counts`` holds training token counts indexed by small id; every text ends with ``END``."""

    def __init__(self, model_dir: str):
        arrays = load_arrays(f"{model_dir}/vocabulary.arrow")
        self._table = HashTable(arrays["keys"], arrays["ids"])
        self.counts = arrays["counts"]
        self.n_words, self.n_tokens, self.n_distinct = arrays["totals"].tolist()

    @classmethod
    def count(cls, texts: DataFrame, model_dir: str, max_words: int) -> "Vocabulary":
        """Count the words in ``texts`` and save up to ``max_words`` of the most frequent to ``model_dir``."""
        with Scratch(texts.sparkSession, "words") as scratch:
            word_counts = (
                map_chunks(texts, _count_words, WORD_COUNTS_SCHEMA)
                .groupBy("word")
                .agg(F.sum("n").alias("n"))
            )
            word_counts, n_texts = scratch.table(word_counts), texts.count()
            # Safe to collect: N tokens have fewer than sqrt(2 N) distinct word frequencies.
            histogram = (
                word_counts.groupBy("n")
                .count()
                .toArrow()
                .sort_by([("n", "descending")])
            )
            frequencies = histogram["n"].to_numpy()
            n_words = histogram["count"].to_numpy()
            is_rare = np.cumsum(n_words) > min(max_words, MAX_VOCABULARY_SIZE)
            is_frequent = F.col("n") > int(frequencies[is_rare].max(initial=0))
            # This write creates the directory, and fails before overwriting anything if a model already exists.
            frequent = materialize_to_parquet(
                word_counts.filter(is_frequent), f"{model_dir}/listed_words"
            )

        frequent = frequent.toArrow().sort_by(
            [("n", "descending"), ("word", "ascending")]
        )
        counts = np.concatenate([[0, n_texts], frequent["n"].to_numpy()])
        small_ids = np.arange(FIRST_WORD, len(counts), dtype=np.int32)
        keys, ids = HashTable.of(frequent["word"].to_numpy().view(np.uint64), small_ids)
        totals = np.array(
            [
                n_words.sum(),
                frequencies @ n_words + n_texts,
                n_words.sum() + (n_texts > 0),
            ]
        )
        save_arrays(
            f"{model_dir}/vocabulary.arrow",
            {"keys": keys, "ids": ids, "counts": counts, "totals": totals},
        )
        return cls(model_dir)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        ids = self._table.get(hashes).astype(np.int64)
        rare_indices = np.flatnonzero(ids == 0)
        rare_hashes = hashes[rare_indices].view(np.int64)
        ids[rare_indices] = np.where(is_hashed(rare_hashes), rare_hashes, ~rare_hashes)
        return ids


def _count_words(chunk: pa.RecordBatch) -> pa.RecordBatch:
    word_hashes, counts = np.unique(
        Words.of(chunk, WHITESPACE_LOWER_TABLE).hashes, return_counts=True
    )
    return pa.record_batch({"word": word_hashes.view(np.int64), "n": counts})
