"""Brute-force Python reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

from tests.llm.corpora import Texts


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: list, width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def get_shingles(words: list, width: int) -> list[tuple]:
    return windows(words, min(width, len(words))) if words else []


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def find_duplicate_line_runs(
    texts: Texts, min_lines: int, min_chars: int
) -> list[tuple]:
    """Find each maximal run of lines that occurred earlier, by checking every earlier occurrence of its first line."""
    lines_by_doc = {
        doc_id: texts[doc_id].split("\n") for doc_id in sorted(texts) if texts[doc_id]
    }
    occurrences, runs = defaultdict(list), []
    for doc_id, lines in lines_by_doc.items():
        last_run_end = 0
        for start, line in enumerate(lines):
            length, source = 0, None
            for source_id, source_start in occurrences[line]:
                while (
                    start + length < len(lines)
                    and lines[start:][: length + 1]
                    == lines_by_doc[source_id][source_start:][: length + 1]
                ):
                    length, source = length + 1, (source_id, source_start)
            occurrences[line].append((doc_id, start))
            n_chars = sum(
                len(run_line)
                for run_line in lines[start : start + length]
                if spaced(run_line)
            )
            if (
                length >= max(min_lines, 1)
                and n_chars >= min_chars
                and start + length > last_run_end
            ):
                runs.append((doc_id, start, length, n_chars, *source))
                last_run_end = start + length
    return runs


def remove_line_runs(texts: Texts, runs: list[tuple]) -> dict[int, str | None]:
    removed_lines = {
        (doc_id, start + offset)
        for doc_id, start, length, *_ in runs
        for offset in range(length)
    }
    return {
        doc_id: text
        and "\n".join(
            line
            for pos, line in enumerate(text.split("\n"))
            if (doc_id, pos) not in removed_lines
        )
        for doc_id, text in texts.items()
    }


def build_shingle_sets(texts: Texts, width: int) -> dict[int, set]:
    return {
        doc_id: set(map(hash, get_shingles(spaced(ascii_lower(text)), width)))
        for doc_id, text in texts.items()
    }


def find_jaccard_pairs(
    shingle_sets: dict[int, set], threshold: Fraction
) -> dict[tuple[int, int], float]:
    similarities = {}
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        min_size, max_size = sorted(
            (len(shingle_sets[left_id]), len(shingle_sets[right_id]))
        )
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
        ):
            n_shared = len(shingle_sets[left_id] & shingle_sets[right_id])
            if (
                n_shared * threshold.denominator
                >= (min_size + max_size - n_shared) * threshold.numerator
            ):
                similarities[left_id, right_id] = n_shared / (
                    min_size + max_size - n_shared
                )
    return similarities


def remove_duplicate_spans(texts: Texts, width: int) -> dict[int, list[str]]:
    """Return each document's words, excluding those in an n-gram that also occurs in an earlier document."""
    seen_hashes, retained_words = set(), {}
    for doc_id in sorted(texts):
        words = spaced(texts[doc_id])
        ngram_hashes = list(map(hash, windows(words, width)))
        removed_positions = {
            start + offset
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen_hashes
            for offset in range(width)
        }
        retained_words[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        seen_hashes.update(ngram_hashes)
    return retained_words


def find_benchmark_hits(
    texts: Texts, benchmark_items: Iterable[tuple], width: int
) -> dict[int, tuple[int, int, list[str]]]:
    """Return each document's word count, matched word count and matching benchmark item ids."""
    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in get_shingles(alphanumeric(text), width):
            items_by_ngram[ngram].add("" if item_id is None else str(item_id))
    widths, hits = set(map(len, items_by_ngram)), {}
    for doc_id, text in texts.items():
        words = alphanumeric(text)
        matches = [
            (pos, ngram)
            for size in widths
            for pos, ngram in enumerate(windows(words, size))
            if ngram in items_by_ngram
        ]
        matched_positions = {
            pos + offset for pos, ngram in matches for offset in range(len(ngram))
        }
        hits[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(
                {item_id for _, ngram in matches for item_id in items_by_ngram[ngram]}
            ),
        )
    return hits


def count_proximity_match_words(
    words: list[str], phrases: Iterable[tuple], slop: int
) -> int:
    """Count the words spanned by phrase matches, allowing each word up to ``slop`` positions after its expected one."""
    covered_positions = set()
    for phrase in (phrase for phrase in phrases if set(phrase) <= set(words)):
        for start in range(-slop, len(words)):
            positions = [
                next(
                    (
                        pos
                        for pos in range(
                            max(expected_pos, 0),
                            min(expected_pos + slop + 1, len(words)),
                        )
                        if words[pos] == word
                    ),
                    None,
                )
                for expected_pos, word in enumerate(phrase, start)
            ]
            if None not in positions:
                covered_positions.update(range(min(positions), max(positions) + 1))
    return len(covered_positions)


class KneserNey:
    """Dictionary-based interpolated trigram model. Unless ``n_types`` is given, unknown words count as one type."""

    START, END = " start", " end"

    def __init__(
        self,
        texts: Iterable[str | None],
        discounts: tuple[float, float],
        n_types: int | None = None,
    ):
        self._discounts, sentences = discounts, [self.tokens(text) for text in texts]
        self.counts = Counter(token for tokens in sentences for token in tokens)
        self._trigrams = defaultdict(Counter)
        self._bigrams = defaultdict(Counter)
        for tokens in sentences:
            self._bigrams[self.START][tokens[0]] += 1
            for x, y, z in windows([self.START, *tokens], 3):
                self._bigrams[y][z] += not self._trigrams[x, y][z]
                self._trigrams[x, y][z] += 1
        self._unigrams = Counter(
            word for next_counts in self._bigrams.values() for word in next_counts
        )
        self._n_unigrams = self._unigrams.total() + (
            n_types or len(self.counts.keys() | {self.END}) + 1
        )

    @classmethod
    def tokens(cls, text: str | None) -> list[str]:
        return [*spaced(ascii_lower(text)), cls.END]

    def score(self, text: str | None) -> float:
        log_prob = 0
        for x, y, z in windows([None, self.START, *self.tokens(text)], 3):
            prob = (self._unigrams[z] + 1) / self._n_unigrams
            for next_counts, discount in zip(
                (self._bigrams[y], self._trigrams[x, y]), self._discounts, strict=True
            ):
                if next_counts:
                    prob = (
                        max(next_counts[z] - discount, 0)
                        + discount * len(next_counts) * prob
                    ) / next_counts.total()
            log_prob += math.log10(prob)
        return log_prob
