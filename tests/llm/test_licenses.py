"""Test the rare-word license index against a brute-force scan and on edited notices."""

import random

from table_parity.llm import plans
from table_parity.llm.license_templates import LICENSE_NOTICES
from table_parity.llm.licenses import scan_licenses
from tests.llm import brute
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.samples import collect_by_key

BASE_LICENSE_PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def assert_base_license_matches(actual: dict, texts: dict) -> None:
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        words = brute.alphanumeric(texts[doc_id])
        matches = {
            pos: BASE_LICENSE_PHRASES[ngram]
            for size in (2, 3)
            for pos, ngram in enumerate(brute.windows(words, size))
            if ngram in BASE_LICENSE_PHRASES
        }
        labels = sorted(set(matches.values()))
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(labels),
        )
        assert tuple(row.values())[1:6] == expected
        assert set(labels) <= set(row["labels"].split(",")) and (
            0 < row["score"] <= 1
        ) == bool(row["labels"])


def test_counts_every_base_phrase_occurrence(spark):
    rng = random.Random(0)
    fragments = [
        "CC",
        "cc",
        "by",
        "BY",
        "all",
        "rights reserved",
        "general public",
        "License",
        "licenses",
        "réserved",
    ]
    texts = {
        n: "".join(rng.choice(fragments) + rng.choice(" -\n_é") for _ in range(n % 40))
        for n in range(300)
    }
    texts |= EDGE_CASE_TEXTS
    assert_base_license_matches(
        collect_by_key(
            scan_licenses(documents(spark, texts, (39, 79), unnamed=("cc by",))),
            "doc_id",
        ),
        texts,
    )


def test_tokenization_and_case_folding_use_ascii_rules(spark):
    non_ascii_chars = (
        "\x85\N{NO-BREAK SPACE}\N{EN DASH}\N{LINE SEPARATOR}\N{KELVIN SIGN}\N{PACKAGE}"
    )
    texts = {
        ord(char): f"{char}CC{char}{char}BY{char}"
        for char in [*map(chr, range(128)), *non_ascii_chars]
    }
    texts[-1] = "ALL R\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}GHTS RESERVED"
    assert_base_license_matches(
        collect_by_key(scan_licenses(documents(spark, texts)), "doc_id"), texts
    )


def test_edited_notices_match_unless_key_phrase_is_missing(spark):
    mit_text = next(notice.text for notice in LICENSE_NOTICES if notice.label == "mit")
    texts = {
        doc_id: "# " + notice.text.replace(", ", ",\n# ")
        for doc_id, notice in enumerate(LICENSE_NOTICES)
    }
    texts |= {
        100: mit_text.replace("any person", "any natural or legal person"),
        101: mit_text.replace("free of charge", "for a fee"),
        102: " ".join(reversed(mit_text.split())),
        103: "Licensed under CC BY-NC 4.0.",
        104: mit_text.removeprefix("Permission"),
    }
    actual = collect_by_key(scan_licenses(documents(spark, texts)), "doc_id")
    for doc_id, notice in enumerate(LICENSE_NOTICES):
        assert set(actual[doc_id]["labels"].split(",")) - {"gpl", "mpl"} == {
            notice.label
        }
        assert actual[doc_id]["score"] == 1
    assert [actual[doc_id]["labels"] for doc_id in range(100, 105)] == [
        "mit",
        "",
        "",
        "cc-by,cc-by-nc",
        "mit",
    ]
    assert 0.5 <= actual[100]["score"] < 1


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, {})).isEmpty()


def test_sample_data_positions_match_brute_force(spark, data_dir):
    actual = collect_by_key(plans.license_scan(spark, data_dir), "doc_id")
    assert_base_license_matches(actual, load_sample_texts(data_dir))
    assert {"mit", "apache-2.0", "gpl,gpl-3.0"} <= {
        row["labels"] for row in actual.values()
    }
