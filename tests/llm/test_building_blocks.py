"""Tests for task-local utilities and the distributed helpers shared by operators."""

import bisect
import random
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from table_parity.llm.arrays import HashTable, slice_by_weight
from table_parity.llm.cluster import (
    SHUFFLE_CLEANUP_CONF,
    Scratch,
    sample_by_hash,
    materialize_to_scratch,
)
from table_parity.llm.components import connected_components
from table_parity.llm.elias_fano import EliasFano, PackedInts
from table_parity.llm.packets import RecordLayout
from table_parity.llm.tiles import replicate_to_tiles
from table_parity.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    WHITESPACE_TABLE,
    WHITESPACE_LOWER_TABLE,
    Words,
)
from tests.llm import brute
from tests.samples import collect_dicts, table, tuples

no_deadline = settings(deadline=None)


@no_deadline
@given(
    st.lists(
        st.text("aAbé1 \t\n\x0b\x00\x1c\x85 .-_", max_size=30)
        | st.text("ab", min_size=47, max_size=60)
    )
)
def test_tokenization_matches_reference_and_hashes_do_not_collide(texts):
    reference_tokenizers = {
        WHITESPACE_TABLE: brute.spaced,
        WHITESPACE_LOWER_TABLE: lambda text: brute.spaced(brute.ascii_lower(text)),
        ALPHANUMERIC_LOWER_TABLE: brute.alphanumeric,
    }
    for byte_table, tokenize in reference_tokenizers.items():
        words = Words([text.encode() for text in texts], byte_table)
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        for width in (1, 3):
            expected = [
                window
                for text in texts
                for window in brute.windows(tokenize(text), width)
            ]
            hashes = words.rolling_hashes(words.windows(width)[1], width).tolist()
            assert (
                len(set(zip(expected, hashes, strict=True)))
                == len(set(expected))
                == len(set(hashes))
            )


def test_word_hash_depends_on_every_byte():
    texts = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(70)
        for suffix_len in range(70)
    ]
    assert len(set(Words(texts, WHITESPACE_TABLE).hashes.tolist())) == len(texts)


@no_deadline
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**40)),
    st.lists(st.integers(0, 50) | st.integers(0, 2**41)),
)
def test_elias_fano_round_trip_and_successor_lookup(values, probes):
    values, probes = sorted(values), probes + values
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert sequence[np.arange(len(values))].tolist() == values
    indices, is_equal = sequence.successor(np.array(probes, np.int64))
    assert indices.tolist() == [bisect.bisect_left(values, probe) for probe in probes]
    assert is_equal.tolist() == [probe in values for probe in probes]


def test_elias_fano_encoded_size_is_within_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 1 << 24, 1 << 14))
    assert 8 * len(EliasFano.encode(values)) < len(values) * (2 + 24 - 14) + 500


@no_deadline
@given(st.lists(st.integers(-(2**40), 2**40)))
def test_packed_ints_round_trip(values):
    assert (
        PackedInts(PackedInts.encode(np.array(values, np.int64)))[
            np.arange(len(values))
        ].tolist()
        == values
    )


def test_hash_table_resolves_collisions_in_last_slot():
    keys = (np.arange(1, 50, dtype=np.uint64) << 32) - 1
    assert HashTable.of(keys[:40], np.arange(1, 41)).get(keys).tolist() == [
        *range(1, 41),
        *[0] * 9,
    ]


def test_slice_by_weight_covers_input_and_only_single_items_exceed_budget():
    assert list(slice_by_weight(np.array([3, 0, 2, 9, 1, 1]), 5)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_packets_preserve_record_order_within_bucket():
    layout = RecordLayout(np.int64, np.bool_)
    values = np.arange(-1500, 1500) * 2**50
    buckets = np.where(np.arange(3000) % 100 == 0, 70_000, 3)
    for packet in layout.packets(buckets, values, values > 0).to_pylist():
        expected = values[buckets == packet["bucket"]]
        assert [column.tolist() for column in layout.unpack([packet["payload"]])] == [
            expected.tolist(),
            (expected > 0).tolist(),
        ]


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(-10, 10), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (7, 7),
        (100, 200),
    ]
    components_df = connected_components(table(spark, "one long, other long", *edges))
    assert dict(tuples(components_df)) == brute.components(
        {node for edge in edges for node in edge}, edges
    )


def test_each_pair_with_active_row_is_in_exactly_one_bounded_tile(spark):
    df = spark.range(90).selectExpr("id", "IF(id < 80, 0, NULL) AS kind")
    tiles = defaultdict(list)
    for row in collect_dicts(
        replicate_to_tiles(df, ["kind"], "id", "0.125", "id % 3 = 0")
    ):
        tiles[row["kind"], row["left_block"], row["right_block"]].append(
            (row["id"], row["block"])
        )
    pair_counts = Counter(
        (id_a, id_b)
        for (_, *blocks), members in tiles.items()
        for (id_a, block_a), (id_b, block_b) in combinations(sorted(members), 2)
        if sorted((block_a, block_b)) == blocks
    )
    assert pair_counts == {
        (a, b): 1
        for a, b in combinations(range(90), 2)
        if (a < 80) == (b < 80) and (a % 3 or b % 3)
    }
    assert max(map(len, tiles.values())) < 40


def test_scratch_cleans_up_only_its_own_tables(spark):
    with Scratch(spark, "test") as scratch:
        scoped_df = scratch.table(spark.range(3))
        materialized_df = materialize_to_scratch(scoped_df, "test")
        files = scoped_df.inputFiles()
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
    assert materialized_df.count() == 3
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_sample_by_hash_has_requested_size_and_is_independent_of_partitioning(spark):
    sample_a, sample_b = (
        tuples(sample_by_hash(spark.range(0, 5000, 1, n_partitions).toDF("doc_id"), 50))
        for n_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 50
