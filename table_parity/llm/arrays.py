"""Small numpy building blocks for the work inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The multipliers of the SplitMix64 finaliser.
MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that any of their bits can serve as a hash."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_FACTORS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_FACTORS[1]
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """A view whose item ``i`` is the eight bytes from byte ``i`` on."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """For groups of these sizes laid end to end, the group of each item."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``counts`` numbers from each of ``starts`` on, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of every run of neighbours that are equal in all ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def sum_by_key(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the amounts of each."""
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], np.add.reduceat(amounts[order], starts)


def find_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its value occurs more than once, and the index of the first item with that value."""
    order = np.argsort(values)
    starts, lengths = find_runs(values[order])
    is_repeated = np.empty(len(values), bool)
    first = np.empty_like(order)
    is_repeated[order] = np.repeat(lengths > 1, lengths)
    first[order] = np.repeat(np.minimum.reduceat(order, starts), lengths)
    return is_repeated, first


def find_in_sorted(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in the sorted array ``ordered``, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[places] == values, places, -1)


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that cover all items. Each weighs at most ``budget``, unless it is a single item."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add the links between ``left`` and ``right`` to ``roots``, which names the least item of each item's set."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


class HashTable(NamedTuple):
    """A table from 64-bit hashes to positive numbers, with linear probing. A value of 0 marks a free slot."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        """A table of distinct ``keys`` that is at most half full."""
        size = max(1 << 16, 1 << (2 * len(keys) - 1).bit_length())
        table = cls(np.zeros(size, np.uint64), np.zeros(size, values.dtype))
        slots = table._home(keys)
        while len(keys):
            free = table.values[slots] == 0
            table.keys[slots[free]] = keys[free]
            placed = free & (table.keys[slots] == keys)
            table.values[slots[placed]] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = (slots[~placed] + 1) % size
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or 0."""
        slots = self._home(keys)
        found = self.values[slots]
        pending = np.flatnonzero((found != 0) & (self.keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) & (len(self.keys) - 1)
            found[pending] = self.values[slots]
            is_other = (found[pending] != 0) & (self.keys[slots] != keys[pending])
            pending = pending[is_other]
            slots = slots[is_other]
        return found

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys & (len(self.keys) - 1)).view(np.int64)
