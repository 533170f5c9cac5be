"""Tests for parsing metric documents and JSON values. The malformed inputs are synthetic."""

import json
from decimal import Decimal

from table_parity.operators import documents as reshape
from table_parity.operators.variants import compare_json_column, with_canonical_json
from table_parity.schemas import COLUMN_KEY, METRIC_FIELDS
from tests.samples import (
    collect_by_key,
    make_metric_document,
    documents,
    profiles,
    make_profile_row,
    table,
    tuples,
    make_unfinished_row,
)

VALID_DOCUMENT = '{"TABLES":{"T":{"A":[{"HASH_AGG":"1"}]}}}'
MALFORMED_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    VALID_DOCUMENT[:-1],
    VALID_DOCUMENT + "x",
    VALID_DOCUMENT + "]",
    VALID_DOCUMENT + "," + VALID_DOCUMENT,
    VALID_DOCUMENT.replace('"1"', r'"\q"'),
    VALID_DOCUMENT.replace('"1"', '"line\nbreak"'),
    VALID_DOCUMENT.replace('"1"', "1"),
    VALID_DOCUMENT.replace('"1"', '["1"]'),
    VALID_DOCUMENT.replace('"1"', '"1",'),
    VALID_DOCUMENT.replace('"1"', '"1","HASH_AGG":"2"'),
    VALID_DOCUMENT.replace('"1"', r'"1","HASH_AG\u0047":"1"'),
    VALID_DOCUMENT.replace('"', "'"),
    VALID_DOCUMENT.replace("TABLES", "tables"),
    '{"TABLES":null}',
    '{"TABLES":{"T":{"A":{"HASH_AGG":"1"}}}}',
    '{"TABLES":{"T":{"A":[{"HASH_AGG":"1"}],"B":null}}}',
    '{"TABLES":{"T":{"A":[{"HASH_AGG":"1"}]},"T":{}}}',
    '{"TABLES":{"T":{"A":[null]}}}',
    '{"TABLES":{"T":{"A":["{}"]}}}',
    '{"TABLES":{"T":[]}}',
    VALID_DOCUMENT[:-1] + ',"ignored":{"a":1,"a":1}}',
]


def test_malformed_documents_yield_no_rows_and_are_reported(spark):
    valid_documents = [
        VALID_DOCUMENT,
        '{"TABLES":{}}',
        '{"TABLES":{"T":{"A":[],"B":[{}]}}}',
    ]
    documents_df = documents(
        spark,
        *[
            make_metric_document(doc_id, text)
            for doc_id, text in enumerate(MALFORMED_DOCUMENTS + valid_documents)
        ]
        * 2,
    )
    assert tuples(reshape.unreadable_documents(documents_df).select("doc_id")) == [
        (doc_id,) for doc_id in range(len(MALFORMED_DOCUMENTS))
    ]
    assert tuples(reshape.flatten_metrics(documents_df)) == [
        (len(MALFORMED_DOCUMENTS), "T", "A", "HASH_AGG", "1")
    ]
    assert reshape.stage_metrics(documents_df).count() == 1


def test_flatten_decodes_names_and_values_without_normalizing(spark):
    metrics = {
        "odd metric": ' "\\\n\U0001f4e6 ' * 20_000,
        "HASH_AGG": None,
        "hash_agg": "null",
    }
    text = json.dumps(
        {"SENDER": [1], "TABLES": {"t.1": {" a": [metrics, {"IGNORED": 1}, None, 7]}}},
        indent=2,
    )
    assert tuples(
        reshape.flatten_metrics(documents(spark, make_metric_document(1, text)))
    ) == [(1, "t.1", " a", name, metrics[name]) for name in sorted(metrics)]


def test_invalid_numeric_metrics_parse_to_null(spark):
    expected_averages = {
        "9007199254740993.00000000005": Decimal("9007199254740993.0000000001"),
        "-0.00000000005": Decimal("-1e-10"),
        "0." + "0" * 10 + "4" + "9" * 60: 0,
        "1" + "0" * 28: None,
        **dict.fromkeys(["NaN", "inf", "", " 1", "1e3", "1\n"]),
    }
    expected_counts = {"007": 7, "-1": -1, str(2**63): None, "1.5": None}
    columns = {
        text: [{"AVERAGE_VALUE": text, "NULL_COUNT": text, "MINIMUM_VALUE": text}]
        for text in expected_averages | expected_counts
    }
    documents_df = documents(
        spark, make_metric_document(1, json.dumps({"TABLES": {"T": columns}}))
    )
    staged = collect_by_key(reshape.stage_metrics(documents_df), "column_name")
    assert {
        text: staged[text]["average_value"] for text in expected_averages
    } == expected_averages
    assert {
        text: staged[text]["null_count"] for text in expected_counts
    } == expected_counts
    assert all(
        row["minimum_value"] == text and row["hash_agg"] is None
        for text, row in staged.items()
    )

    pivoted_df = reshape.pivot_metrics(reshape.flatten_metrics(documents_df))
    assert tuples(pivoted_df) == tuples(
        reshape.stage_metrics(documents_df).select(pivoted_df.columns)
    )


def test_unpivot_and_pivot_round_trip_is_lossless(spark):
    profiles_df = profiles(
        spark,
        make_profile_row(
            average_value=Decimal("-9e15"),
            median_value=Decimal("1e-10"),
            minimum_value="",
        ),
        make_unfinished_row(2),
    )
    assert tuples(
        reshape.pivot_metrics(reshape.unpivot_profiles(profiles_df))
    ) == tuples(profiles_df.select(*COLUMN_KEY, *METRIC_FIELDS))


def test_canonical_json_matches_only_for_equivalent_values(spark):
    equivalent_groups = [
        ['{"a":1,"b":[1,2]}', ' { "b" : [1, 2.0],\n"\\u0061" : 1 } '],
        ['{"a":1,"b":[2,1]}'],
        ['{"A":1,"b":[1,2]}'],
        ["100", "1e2", "100.000", "1.0E+2", "10000e-2", "100." + "0" * 50],
        ['"100"'],
        ['"1e2 "', '"1\\u00652 "'],
        ["0", "-0", "-0.0", "0e99"],
        ["-0.015", "-1.5e-2"],
        ["10000000000", "1e10"],
        ["9007199254740993", "9.007199254740993e15"],
        ["9007199254740992"],
        ['{"x":1e400}', '{"x":1' + "0" * 400 + "}"],
        ['{"x":2e400}'],
        ["[1e-400]", "[10e-401]"],
        ["1" * 45],
        ["1" * 44 + "2"],
        ["null", " null"],
        ['"null"'],
        ['"a/\u00e9"', '"a\\/\\u00E9"'],
    ]
    invalid_json = [
        "",
        " ",
        "nul",
        "[",
        "{} x",
        "1,2",
        "1] ",
        "01",
        "01e2",
        "1e2.5",
        ".5e1",
        "NaN",
        '{"a":1,"a":1}',
        "{1e400:1}",
        '"a',
    ]
    rows = [
        (group_id, text)
        for group_id, texts in enumerate(equivalent_groups)
        for text in texts
    ] + [(None, text) for text in invalid_json]
    canonical_rows = tuples(
        with_canonical_json(
            table(spark, "value int, text string", *rows), "text", "json"
        )
        .select("value", "json")
        .distinct()
    )
    assert canonical_rows[0] == (None, None)
    assert [group_id for group_id, _ in canonical_rows[1:]] == list(
        range(len(equivalent_groups))
    )
    assert len({canonical for _, canonical in canonical_rows}) == len(canonical_rows)


def test_invalid_json_is_counted_but_not_compared(spark):
    qa_df = table(
        spark,
        "day int, v string",
        (1, "{"),
        (1, None),
        (1, "[1]"),
        (None, "[1]"),
        (None, "[1]"),
        (3, "null"),
    )
    prod_df = table(
        spark, "day int, v string", (1, "["), (1, None), (1, "[ 1 ]"), (None, "[1]")
    )
    assert tuples(compare_json_column(qa_df, prod_df, "v", by="day")) == [
        (None, 0, 0, 0, 0, 1, 1, False),
        (1, 1, 1, 1, 1, 1, 1, True),
        (3, 0, 0, 0, 0, 1, 0, False),
    ]
