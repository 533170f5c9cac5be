"""Exact Jaccard similarity self-join on word shingle sets, and near-duplicate grouping based on its links.

Sets are compared in size-banded tiles: popcounts of hashed bitmaps give an upper bound on each overlap, and the
remaining candidates are intersected as sorted arrays. Three lossless pruning steps decide which sets share a tile:

1. Identical sets are deduplicated to a single representative.
2. Sets with too many shingles unique to their document cannot reach the threshold and are filtered out.
3. Prefix filtering (Chaudhuri et al., 2006): two similar sets must share one of their rarest shingles, so sets are
   only compared within a ``family``, a connected component over those shingles.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.llm import limits
from table_parity.llm.arrays import (
    find_in_sorted,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_duplicates,
    union_edges,
)
from table_parity.llm.cluster import (
    Scratch,
    join_on_doc_id,
    map_chunks,
    select_texts,
    materialize_to_scratch,
)
from table_parity.llm.components import connected_components
from table_parity.llm.packets import (
    PACKET_SCHEMA,
    RecordLayout,
    pack_partial_sums,
    compute_num_buckets,
    group_by_bucket,
    sum_by_document,
)
from table_parity.llm.tiles import TILE_KEYS, split_tile_sides, replicate_to_tiles
from table_parity.llm.words import WHITESPACE_LOWER_TABLE, Words
from table_parity.operators.joins import join_aggregated

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BITS_PER_SHINGLE = 2

# Fields: truncated shingle hash, id of a document containing it, and whether it is already known to be shared.
SHINGLE_OCCURRENCE_LAYOUT = RecordLayout(np.uint32, np.int64, np.bool_)

CELL_KEYS = ("family", "band")
EDGES_SCHEMA = "left_id long, right_id long, similarity double"


def group_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the minimum id in the connected component) per ``doc_id``.

    Links come from ``jaccard_join``. A document with no links, such as one with no words, is its own component.
    """
    members, links = jaccard_join(docs, width, threshold, every_link=False)
    components = connected_components(links.select("left_id", "right_id")).toDF(
        "representative", "component"
    )
    grouped = members.join(components, "representative", "left")
    return grouped.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, representative) AS component_id"
    )


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    every_link: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Map documents to representatives and find representative pairs with Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds the distinct 64-bit hashes
    of its ``width``-word n-grams; a shorter text is a single shingle. Null texts and texts with no words have an empty
    set, which never matches another. Duplicate rows count once, rows with a null id are dropped, and other columns
    are ignored.

    The first DataFrame has ``doc_id``, ``n_shingles`` and ``representative``, the minimum id with an identical set.
    The second has ``left_id``, ``right_id`` (always the larger id) and their ``similarity``. If ``every_link`` is
    false, links between already connected sets are skipped, so the cost of a large near-duplicate group is roughly
    linear in its size.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    texts = select_texts(docs)
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with Scratch(docs.sparkSession, "shingles") as scratch:
        members = materialize_to_scratch(
            _assign_representatives(texts, width, scratch), "shingle-sets"
        )
        candidate_texts = join_on_doc_id(
            texts,
            scratch.table(
                _filter_by_shared_shingles(texts, members, width, min_similarity)
            ),
            "inner",
        )
        shingle_sets = map_chunks(
            candidate_texts,
            partial(_build_shingle_batch, width),
            "doc_id long, shingles array<long>",
        )
        shingle_sets = scratch.table(
            shingle_sets.groupBy("doc_id").agg(F.max("shingles").alias("shingles"))
        )
        cells = scratch.table(
            _assign_size_band_cells(
                _group_candidate_sets(shingle_sets, min_similarity, scratch),
                min_similarity,
            )
        )
        return members, materialize_to_scratch(
            _find_similar_pairs(
                cells, shingle_sets, min_similarity, every_link, scratch
            ),
            "similar-pairs",
        )


def _compute_shingle_sets(chunk: pa.RecordBatch, width: int) -> list[np.ndarray]:
    words = Words.of(chunk, WHITESPACE_LOWER_TABLE)
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    shingles = words.rolling_hashes(
        concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    ).view(np.int64)
    sorted_shingles = map(np.sort, np.split(shingles, counts_to_offsets(counts)[1:-1]))
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_shingles
    ]


def _build_shingle_batch(width: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    shingle_sets = pa.array(_compute_shingle_sets(chunk, width), pa.list_(pa.int64()))
    return pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingle_sets})


def _assign_representatives(
    texts: DataFrame, width: int, scratch: Scratch
) -> DataFrame:
    def summarize_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = _compute_shingle_sets(chunk, width)
        columns = [
            chunk["doc_id"],
            pa.array(map(len, shingle_sets)),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
        ]
        return pa.record_batch(columns, ["doc_id", "n_shingles", "digest"])

    summaries = map_chunks(
        texts, summarize_chunk, "doc_id long, n_shingles long, digest binary"
    ).groupBy("doc_id")
    summaries = summaries.agg(F.max(F.struct("n_shingles", "digest")).alias("summary"))
    summaries = scratch.table(summaries.select("doc_id", "summary.*"))
    representatives = (
        summaries.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"))
    )
    return join_aggregated(summaries, representatives, ["digest"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS representative"
    )


def _filter_by_shared_shingles(
    texts: DataFrame, members: DataFrame, width: int, min_similarity: Fraction
) -> DataFrame:
    """Return the representatives that may share enough shingles with the rest of the corpus to reach the threshold.

    Hashes are truncated before the shuffle. Collisions can make a unique shingle look shared, but never the reverse.
    The texts are sorted so that a retried task produces the same chunks.
    """
    n_buckets = compute_num_buckets(
        texts.sparkSession, members.agg(F.sum("n_shingles")).first()[0] or 0
    )

    def emit_occurrences(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = _compute_shingle_sets(chunk, width)
        shingles = np.concatenate(shingle_sets)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), list(map(len, shingle_sets)))
        is_shared, first_idx = find_duplicates(shingles)
        is_first = first_idx == np.arange(len(shingles))
        return SHINGLE_OCCURRENCE_LAYOUT.packets(
            (shingles[is_first] >> 32) % n_buckets,
            shingles[is_first],
            doc_ids[is_first],
            is_shared[is_first],
        )

    def count_unshared_shingles(packets: pa.Table) -> pa.Table:
        keys, doc_ids, is_shared = SHINGLE_OCCURRENCE_LAYOUT.unpack(
            packets["payload"].to_pylist()
        )
        doc_ids, counts = np.unique(
            doc_ids[~is_shared & ~find_duplicates(keys)[0]], return_counts=True
        )
        return pa.table(pack_partial_sums(doc_ids, counts, n_buckets))

    occurrences = group_by_bucket(
        map_chunks(
            texts.sortWithinPartitions("doc_id"), emit_occurrences, PACKET_SCHEMA
        ),
        n_buckets,
    )
    unshared_counts = sum_by_document(
        occurrences.applyInArrow(count_unshared_shingles, PACKET_SCHEMA),
        n_buckets,
        "n_own",
    )
    representatives = members.filter("doc_id = representative AND n_shingles > 0").join(
        unshared_counts, "doc_id", "left"
    )
    return representatives.filter(
        f"n_shingles - coalesce(n_own, 0) >= {_ceil_fraction_expr('n_shingles', min_similarity)}"
    ).select("doc_id")


def _ceil_fraction_expr(size_expr: str, fraction: Fraction) -> str:
    """Build a SQL expression for ``ceil(size_expr * fraction)`` using integer arithmetic."""
    return f"((({size_expr}) * {fraction.numerator}L + {fraction.denominator - 1}) div {fraction.denominator})"


def _group_candidate_sets(
    shingle_sets: DataFrame, min_similarity: Fraction, scratch: Scratch
) -> DataFrame:
    """Apply prefix filtering and return the ``family``, ``size`` and shared shingle count of each candidate set."""
    postings = shingle_sets.selectExpr(
        "doc_id", "bigint(size(shingles)) AS size", "shingles"
    )
    postings = postings.selectExpr("doc_id", "size", "explode(shingles) AS shingle")
    shared_postings = postings.join(
        scratch.table(postings.groupBy("shingle").count().filter("count > 1")),
        "shingle",
    )
    ranked = shared_postings.selectExpr(
        "doc_id",
        "size",
        "shingle",
        "row_number() OVER (PARTITION BY doc_id ORDER BY count, shingle) AS rarity",
        "count(*) OVER (PARTITION BY doc_id) AS n_shared",
    )
    prefixes = scratch.table(
        ranked.filter(
            f"rarity <= n_shared - {_ceil_fraction_expr('size', min_similarity)} + 1"
        )
    )
    min_doc_ids = prefixes.groupBy("shingle").agg(F.min("doc_id").alias("leader"))
    components = connected_components(
        join_aggregated(prefixes, min_doc_ids, ["shingle"]).select("doc_id", "leader")
    )
    sizes = prefixes.filter("rarity = 1").select("doc_id", "size", "n_shared")
    return sizes.join(components.toDF("doc_id", "family"), "doc_id")


def _assign_size_band_cells(
    candidate_sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Assign each set to the cell for its size band and replicate it to the band below, flagged ``is_visitor``.

    Bands are wide enough that similar sets are at most one band apart. A cell's ``centre`` is the set with the
    highest fraction of shared shingles.
    """
    banded = candidate_sets.selectExpr("*", "explode(array(false, true)) AS is_visitor")
    banded = banded.selectExpr(
        "*",
        f"floor(ln(size) / {math.log(1 / min_similarity) + 1e-6}D) - int(is_visitor) AS band",
    )
    banded = banded.selectExpr(
        "*",
        f"greatest(size / {limits.BLOCK_SHINGLES}, 1 / {limits.BLOCK_SETS}) AS load",
    )
    cell_stats = banded.groupBy(*CELL_KEYS).agg(
        F.expr("count(*) > 1 AND NOT every(is_visitor) AS has_pairs"),
        F.expr("sum(load) > 1 AS is_large"),
        F.expr("min(size) AS least_size"),
        F.expr("min_by(doc_id, struct(-n_shared / size, doc_id)) AS centre"),
    )
    min_overlap_expr = _ceil_fraction_expr(
        "size + least_size", min_similarity / (1 + min_similarity)
    )
    return join_aggregated(banded, cell_stats.filter("has_pairs"), CELL_KEYS).filter(
        f"n_shared >= {min_overlap_expr}"
    )


def _find_similar_pairs(
    cells: DataFrame,
    shingle_sets: DataFrame,
    min_similarity: Fraction,
    every_link: bool,
    scratch: Scratch,
) -> DataFrame:
    """Find the links within each cell.

    Unless ``every_link`` is set, sets linked to the centre of a large cell need not be compared with each other.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_similarity, every_link)

    def find_links(members: DataFrame, is_passive_expr: str) -> DataFrame:
        tiles = replicate_to_tiles(
            members, CELL_KEYS, "doc_id", "load", is_passive_expr
        ).join(shingle_sets, "doc_id")
        tiles = tiles.select(
            *CELL_KEYS,
            *TILE_KEYS,
            "block",
            "doc_id",
            "is_visitor",
            "n_shared",
            "shingles",
        )
        return tiles.groupBy(*CELL_KEYS, *TILE_KEYS).applyInArrow(
            compare_tile, EDGES_SCHEMA
        )

    if every_link:
        return find_links(cells, "false")
    large_cells = cells.filter("is_large").withColumn("is_visitor", F.lit(False))
    centre_links = scratch.table(find_links(large_cells, "doc_id != centre").distinct())
    is_centre_link = F.expr(
        "least(doc_id, centre) = left_id AND greatest(doc_id, centre) = right_id"
    )
    cells_with_links = scratch.table(cells.join(centre_links, is_centre_link, "left"))
    return centre_links.union(
        find_links(
            cells_with_links, "(is_large AND doc_id = centre OR similarity IS NOT NULL)"
        )
    )


def _compare_tile(
    tile: pa.Table, min_similarity: Fraction, every_link: bool
) -> pa.Table:
    """Return the links between the left and right sides of a tile."""
    tile, left, right = split_tile_sides(tile, "doc_id")
    doc_ids, is_visitor, n_shared = (
        tile[name].to_numpy() for name in ("doc_id", "is_visitor", "n_shared")
    )
    shingle_sets = tile["shingles"].chunk(0)
    shingles = shingle_sets.flatten().to_numpy()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    offsets = counts_to_offsets(sizes)
    bitmaps = _build_bitmaps(shingles, sizes)
    roots = np.arange(len(tile))
    links = [(doc_ids[:0], doc_ids[:0], np.empty(0))]

    def meets_threshold(
        overlaps: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return (
            overlaps * min_similarity.denominator
            >= (sizes[row] + sizes[candidates] - overlaps) * min_similarity.numerator
        )

    for row in left:
        candidates = np.arange(max(row + 1, right.start), right.stop)
        candidates = candidates[
            ~(is_visitor[row] & is_visitor[candidates])
            & (every_link | (roots[row] != roots[candidates]))
        ]
        candidates = candidates[
            meets_threshold(
                np.minimum(n_shared[row], n_shared[candidates]), row, candidates
            )
        ]
        hamming_distances = np.bitwise_count(bitmaps[row] ^ bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            meets_threshold(
                (sizes[row] + sizes[candidates] - hamming_distances) // 2,
                row,
                candidates,
            )
        ]
        if not len(candidates):
            continue
        positions = find_in_sorted(
            shingles[offsets[row] : offsets[row + 1]],
            shingles[concat_ranges(offsets[candidates], sizes[candidates])],
        )
        overlaps = np.add.reduceat(
            positions >= 0, counts_to_offsets(sizes[candidates])[:-1]
        )
        is_link = meets_threshold(overlaps, row, candidates)
        candidates, overlaps = candidates[is_link], overlaps[is_link]
        src_rows = np.full(len(candidates), row)
        union_edges(roots, src_rows, candidates)
        links.append(
            (
                doc_ids[src_rows],
                doc_ids[candidates],
                overlaps / (sizes[row] + sizes[candidates] - overlaps),
            )
        )
    src_ids, dst_ids, similarity = map(np.concatenate, zip(*links, strict=True))
    columns = {
        "left_id": np.minimum(src_ids, dst_ids),
        "right_id": np.maximum(src_ids, dst_ids),
        "similarity": similarity,
    }
    return pa.table(columns)


def _build_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, with each shingle toggling one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_words = math.ceil(BITS_PER_SHINGLE * sizes.max() / 64)
    bitmaps = np.zeros(len(sizes) * n_words, np.uint64)
    word_idx = counts_to_group_ids(sizes) * n_words + (shingles >> 6) % n_words
    bit_idx = (shingles & 63).view(np.uint64)
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << bit_idx)
    return bitmaps.reshape(len(sizes), n_words)
