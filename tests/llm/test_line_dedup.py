"""Test line-run deduplication against a brute-force search of all earlier positions."""

import random

from table_parity.llm import plans
from table_parity.llm.cluster import Scratch
from table_parity.llm.line_dedup import remove_repeated_lines, find_repeated_line_runs
from table_parity.llm.suffix_array import SuffixArray
from tests.llm import brute
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    load_sample_texts,
)
from tests.samples import sort_rows, table, tuples


def test_suffix_array_sorts_suffixes_and_finds_longest_previous_matches(
    spark, in_small_pieces
):
    rng = random.Random(2)
    sequences = [[rng.randrange(2) for _ in range(18)] for _ in range(5)] + [
        [1] * 11,
        [1] * 11,
        [],
    ]
    symbols = [
        symbol for i, sequence in enumerate(sequences) for symbol in (*sequence, -1 - i)
    ]

    def find_longest_previous_match(position: int) -> tuple[int, int, int]:
        lcp_lengths = [
            next(n for n in range(99) if symbols[start + n] != symbols[position + n])
            for start in range(position)
        ] or [0]
        return position, max(lcp_lengths), lcp_lengths.index(max(lcp_lengths))

    with Scratch(spark, "test") as scratch:
        suffix_array = SuffixArray(
            table(spark, "place long, symbol long", *enumerate(symbols)), scratch
        )
        assert tuples(suffix_array.order()) == list(
            enumerate(sorted(range(len(symbols)), key=lambda start: symbols[start:]))
        )
        assert tuples(suffix_array.previous_repeats()) == [
            match
            for match in map(find_longest_previous_match, range(len(symbols)))
            if match[1]
        ]


def test_finds_maximal_runs_and_their_first_occurrences(spark):
    rng = random.Random(3)
    lines = ["", "}", "Home", "Contact us", "Contact us ", "Read more about it"]
    texts = {
        n: "\n".join(rng.choice([*lines, f"only in {n} at {i}"]) for i in range(25))
        for n in range(14)
    }
    texts |= {20: "Home\n}\nHome\n}\nHome", 21: "Home\n}\nHome\n}\nHome"}
    runs_df = find_repeated_line_runs(
        documents(spark, texts, repeated=(0, 21)), min_lines=2, min_chars=12
    )
    assert tuples(runs_df) == brute.find_duplicate_line_runs(texts, 2, 12)


def test_preserves_edge_case_rows_and_extra_columns(spark, in_small_pieces):
    footer = "All of this is made up for the test."
    texts = {
        1: f"first\n{footer}\n",
        2: f"{footer}\n\nsecond\nfirst",
        3: footer,
        4: EDGE_CASE_TEXTS[-2],
        5: "one",
    }
    texts |= EDGE_CASE_TEXTS
    deduped_df = remove_repeated_lines(
        documents(spark, texts, repeated=(1, 2), unnamed=(footer,))
    )
    expected_texts = texts | {2: "second", 3: "", 4: "", 2**63 - 1: ""}
    expected = [
        *expected_texts.items(),
        (1, expected_texts[1]),
        (2, expected_texts[2]),
        (None, footer),
    ]
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_lines",
        "n_removed_lines",
    ]
    actual = tuples(deduped_df)
    assert [row[:-2] for row in actual] == sort_rows(
        (*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected
    )
    line_counts = {row[0]: row[-2:] for row in actual}
    assert [line_counts[doc_id] for doc_id in (-5, -4, 1, 2, 3)] == [
        (0, 0),
        (0, 0),
        (3, 0),
        (4, 3),
        (1, 1),
    ]


def test_removes_isolated_short_duplicates_and_keeps_blank_lines(spark):
    texts = {1: "a\nHome\nb\n\nc\n \r\nd\n}", 2: "e\nHome\nf\n\ng\n \r\nh\n}\nHome\ne"}
    deduped_df = remove_repeated_lines(documents(spark, texts)).select("doc_id", "text")
    assert dict(tuples(deduped_df)) == {1: texts[1], 2: "e\nf\n\ng\n \r\nh"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, {})).isEmpty()


def test_sample_data_dedup_matches_brute_force(spark, data_dir):
    texts = load_sample_texts(data_dir)
    expected = brute.remove_line_runs(
        texts, brute.find_duplicate_line_runs(texts, min_lines=1, min_chars=1)
    )
    assert (
        dict(tuples(plans.line_dedup(spark, data_dir).select("doc_id", "text")))
        == expected
        != texts
    )
