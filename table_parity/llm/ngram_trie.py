"""One shard of a trigram model, stored as a trie with one level per word in a file that tasks memory-map.

Each level lists the children of all nodes in the previous level, in order. It is encoded as two Elias-Fano sequences:
pointers to each node's children, and the children's word IDs. Each ID is offset by the last value before its sibling
group to keep the sequence monotonic (Pibiri and Venturini, 2017). Logarithms are stored as integer multiples of
``QUANTISATION_STEP``.
"""

import re
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from table_parity.llm.arrays import find_in_sorted, counts_to_offsets, find_runs
from table_parity.llm.elias_fano import EliasFano, PackedInts

# A word ID is either an integer below this limit or a 64-bit hash.
SMALL_ID_LIMIT = 1 << 19
QUANTISATION_STEP = 1 / 128


def quantise_log_ratios(ratios: np.ndarray) -> np.ndarray:
    """Return the base-10 logarithms of ``ratios`` in integer units of ``QUANTISATION_STEP``."""
    return np.rint(np.log10(ratios) / QUANTISATION_STEP).astype(np.int64)


def is_hashed(ids: np.ndarray) -> np.ndarray:
    return ids.view(np.uint64) >= SMALL_ID_LIMIT


def unique_hashed_ids(*id_columns: np.ndarray) -> np.ndarray:
    """Return the distinct hashed IDs in sorted order."""
    hashes = np.sort(
        np.concatenate([column[is_hashed(column)] for column in id_columns])
    )
    return hashes[find_runs(hashes)[0]]


def to_local_ids(hashes: np.ndarray, *id_columns: np.ndarray) -> list[np.ndarray]:
    """Map word IDs to dense, task-local IDs.

    Small IDs are unchanged. They are followed by one ID for all words missing from ``hashes``, then one ID per hash.
    """
    columns = [column.copy() for column in id_columns]
    for column in columns:
        hashed_indices = np.flatnonzero(is_hashed(column))
        column[hashed_indices] = (
            SMALL_ID_LIMIT + 1 + find_in_sorted(hashes, column[hashed_indices])
        )
    return columns


def pack_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair of local IDs into one integer key that sorts by ``first``, then ``second``."""
    return first << 32 | second


def argsort_ngrams(*id_columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort n-grams lexicographically by their local IDs."""
    keys = pack_pair_keys(*id_columns[:2])
    for column in id_columns[2:]:
        keys = pack_pair_keys(np.unique(keys, return_inverse=True)[1], column)
    return np.argsort(keys)


def save_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write ``arrays`` to an Arrow file atomically, so that a task can safely run twice."""
    filesystem, file_path = _resolve_filesystem(path)
    batch = pa.record_batch(
        {
            key: pa.LargeListArray.from_arrays([0, len(array)], array)
            for key, array in arrays.items()
        }
    )
    temp_path = f"{file_path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, file_path)


def load_arrays(path: str) -> dict[str, np.ndarray]:
    """Load arrays from an Arrow file. Locally mounted files are memory-mapped; remote files are fetched in one read."""
    filesystem, file_path = _resolve_filesystem(path)
    with (
        pa.memory_map(file_path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(file_path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.schema.names}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


class TrieLevel:
    """One level of the trie, holding the children of all nodes in the previous level."""

    def __init__(self, arrays: Mapping[str, np.ndarray], depth: int):
        self._pointers = EliasFano(arrays[f"pointers_{depth}"])
        self._words = EliasFano(arrays[f"words_{depth}"])

    @staticmethod
    def encode(
        depth: int, n_children: np.ndarray, word_ids: np.ndarray
    ) -> dict[str, np.ndarray]:
        pointers = counts_to_offsets(n_children)
        group_sizes = n_children[n_children > 0]
        base_offsets = counts_to_offsets(word_ids[np.cumsum(group_sizes) - 1] + 1)[:-1]
        monotonic_ids = np.concatenate(
            [[0], np.repeat(base_offsets, group_sizes) + word_ids + 1]
        )
        return {
            f"pointers_{depth}": EliasFano.encode(pointers),
            f"words_{depth}": EliasFano.encode(monotonic_ids),
        }

    def children(
        self, parents: np.ndarray, n_words: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the child node index for each of ``word_ids``, or -1 if it is not found.

        ``word_ids`` is grouped by parent, with ``n_words`` entries for each. A missing parent is given as -1.
        """
        clamped_parents = np.maximum(parents, 0)
        start = self._pointers[clamped_parents]
        stop = self._pointers[parents + 1]
        has_children = stop > start
        query_indices = np.flatnonzero(np.repeat(has_children, n_words))
        n_queries = n_words[has_children]
        base_offsets = np.repeat(self._words[start[has_children]], n_queries)
        positions, is_equal = self._words.successor(
            base_offsets + word_ids[query_indices] + 1
        )
        is_child = is_equal & (positions <= np.repeat(stop[has_children], n_queries))
        nodes = np.full(len(word_ids), -1)
        nodes[query_indices[is_child]] = positions[is_child] - 1
        return nodes


class TrieShard:
    """A trie of the bigrams ``x y`` that hash to one shard and the trigrams ``x y z`` that extend them.

    Each n-gram stores a lift: the ratio of its last word's probability to the backoff estimate it replaces. For a
    bigram, this is multiplied by the backoff weight of the context ``x y``. A text's log terms therefore sum to its
    log probability even though they come from different shards. Each shard stores the hashes for its own local IDs.
    """

    def __init__(self, path: str):
        arrays = load_arrays(path)
        self._hashes = arrays["hashes"]
        self._levels = [TrieLevel(arrays, depth) for depth in (1, 2, 3)]
        self._bigram_lifts, self._trigram_lifts = (
            PackedInts(arrays[f"{ngram_type}_lifts"])
            for ngram_type in ("bigram", "trigram")
        )

    @staticmethod
    def write(
        path: str,
        hashes: np.ndarray,
        bigrams: list[np.ndarray],
        trigrams: list[np.ndarray],
        **ratios: np.ndarray,
    ) -> None:
        """Write sorted n-grams and their lifts. A bigram is two local IDs; a trigram is a bigram index and one ID."""
        (x, y), (parents, z) = bigrams, trigrams
        starts, n_bigrams = find_runs(x)
        arrays = {
            "hashes": hashes,
            **TrieLevel.encode(1, np.array([len(starts)]), x[starts]),
            **TrieLevel.encode(2, n_bigrams, y),
            **TrieLevel.encode(3, np.bincount(parents, minlength=len(x)), z),
            **{
                name: PackedInts.encode(quantise_log_ratios(values))
                for name, values in ratios.items()
            },
        }
        save_arrays(path, arrays)

    def steps(self, *trigrams: np.ndarray) -> np.ndarray:
        """Return the sum of the quantised log lifts of ``x y`` and ``x y z`` for each trigram of word IDs."""
        trigrams = to_local_ids(self._hashes, *trigrams)
        order = argsort_ngrams(*trigrams)
        x, y, z = (column[order] for column in trigrams)
        bigram_starts, n_trigrams = find_runs(x, y)
        unigram_starts, n_bigrams = find_runs(x[bigram_starts])
        unigram_nodes = self._levels[0].children(
            np.zeros(1, np.int64),
            np.array([len(unigram_starts)]),
            x[bigram_starts[unigram_starts]],
        )
        bigram_nodes = self._levels[1].children(
            unigram_nodes, n_bigrams, y[bigram_starts]
        )
        trigram_nodes = self._levels[2].children(bigram_nodes, n_trigrams, z)

        bigram_lifts = np.zeros(len(bigram_starts), np.int64)
        matched = np.flatnonzero(bigram_nodes >= 0)
        bigram_lifts[matched] = self._bigram_lifts[bigram_nodes[matched]]
        total_lifts = np.empty(len(order), np.int64)
        matched = np.flatnonzero(trigram_nodes >= 0)
        total_lifts[order] = np.repeat(bigram_lifts, n_trigrams)
        total_lifts[order[matched]] += self._trigram_lifts[trigram_nodes[matched]]
        return total_lifts
