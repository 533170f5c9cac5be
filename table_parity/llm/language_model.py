"""Train and score a word trigram language model with interpolated Kneser-Ney smoothing on a corpus of any size.

The model is a directory of trie shards whose number grows with the corpus. Each task loads at most one shard: scoring
partitions trigrams by their first two words, looks them up in the matching shard, and sums the results per document.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_parity.llm import limits
from table_parity.llm.arrays import mix64, counts_to_offsets, find_runs, sum_by_key
from table_parity.llm.cluster import (
    Scratch,
    distribute_package,
    get_shuffle_partitions,
    select_texts,
    materialize_to_parquet,
    materialize_to_scratch,
)
from table_parity.llm.ngram_trie import (
    SMALL_ID_LIMIT,
    QUANTISATION_STEP,
    TrieShard,
    unique_hashed_ids,
    is_hashed,
    to_local_ids,
    load_arrays,
    argsort_ngrams,
    pack_pair_keys,
    save_arrays,
)
from table_parity.llm.packets import (
    PACKET_SCHEMA,
    RecordLayout,
    pack_partial_sums,
    compute_num_buckets,
    group_by_bucket,
    sum_by_document,
)
from table_parity.llm.vocabulary import END, MAX_VOCABULARY_SIZE, START, Vocabulary
from table_parity.llm.words import WHITESPACE_LOWER_TABLE, Words, iter_chunks
from table_parity.operators.joins import union_all
from table_parity.runtime import new_scratch_path

# Absolute discounts for bigram and trigram counts. A trigram discount of None is estimated from the data.
DISCOUNTS = (0.8, None)

# Build shards in waves so that only a fraction of the n-grams is in shuffle files at a time.
BUILD_WAVES = 3

# Fields: second word, third word, first word, trigram count.
TRIGRAM_COUNT_LAYOUT = RecordLayout(np.int64, np.int64, np.int64, np.uint32)
# Fields: word ids, n-gram count, continuation count (distinct preceding words) of the last two words.
BIGRAMS = RecordLayout(*[np.int64] * 4)
TRIGRAMS = RecordLayout(*[np.int64] * 5)
# Fields: rare word, shard that needs it, count of a bigram it ends, continuation count of a bigram it starts.
WORD_OCCURRENCE_LAYOUT = RecordLayout(*[np.int64] * 4)
# Fields: rare word, distinct predecessors, distinct successors, total continuation count of the bigrams it starts.
UNIGRAM_LAYOUT = RecordLayout(*[np.int64] * 4)
# Fields: three consecutive word ids, document id.
REQUEST_LAYOUT = RecordLayout(*[np.int64] * 4)

# Packets of n-grams of order ``depth``, with the number of n-grams in each packet that occur once and twice.
NGRAM_COUNTS_SCHEMA = f"{PACKET_SCHEMA}, depth long, n_once long, n_twice long"
RARE_WORDS_SCHEMA = "word long, n long, weight double"
SHARD_STATS_SCHEMA = "shard long, n_tokens long, n_bigrams long, n_trigrams long"
WORD_TERMS_SCHEMA = "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>"

Batches = Iterator[pa.RecordBatch]


class LanguageModel:
    """A trigram model stored in ``folder``. Text is split on ASCII whitespace, with A-Z lowercased and an end token."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        discounts: tuple[float, float | None] = DISCOUNTS,
        max_vocabulary_size: int = MAX_VOCABULARY_SIZE,
    ) -> "LanguageModel":
        """Train on the ``text`` column of ``docs`` and write the model to ``folder``, a new path on shared storage.

        Every word has a unique id. Tasks hold statistics for the ``max_vocabulary_size`` most frequent words in memory;
        the remaining (rare) words are joined in, with the same result. Null texts are treated as empty, duplicate rows
        are counted each time, and empty input gives an empty model. Low-frequency trigrams are not pruned.
        """
        bigram_discount, trigram_discount = discounts
        if not (
            0 < bigram_discount <= 1
            and (trigram_discount is None or 0 < trigram_discount <= 1)
        ):
            raise ValueError("Discounts must be above 0 and at most 1")
        spark = docs.sparkSession
        texts = docs.select("text")
        folder = folder or new_scratch_path(spark, "language-model")
        with Scratch(spark, "ngrams") as scratch:
            vocabulary = Vocabulary.count(texts, folder, max_vocabulary_size)
            n_shards = compute_num_buckets(spark, vocabulary.n_tokens)
            by_suffix = group_by_bucket(
                texts.mapInArrow(
                    partial(_count_trigrams, folder, n_shards), PACKET_SCHEMA
                ),
                n_shards,
            )
            ngram_counts = scratch.table(
                by_suffix.applyInArrow(
                    _make_continuation_counter(n_shards), NGRAM_COUNTS_SCHEMA
                )
            )
            ngrams = ngram_counts.select("bucket", "payload", "depth")
            builder = _make_shard_builder(
                folder,
                bigram_discount,
                trigram_discount or _estimate_discount(ngram_counts),
            )
            _write_unigrams(
                ngrams.filter("depth = 2"), folder, vocabulary, bigram_discount
            )
            unigrams = _build_rare_unigrams(
                ngrams, folder, n_shards, bigram_discount, scratch
            )
            shard_inputs = union_all(
                [ngrams, unigrams, spark.range(n_shards).toDF("bucket")]
            )
            for wave in range(BUILD_WAVES):
                wave_groups = group_by_bucket(
                    shard_inputs.filter(
                        f"bucket * {BUILD_WAVES} div {n_shards} = {wave}"
                    ),
                    n_shards,
                )
                materialize_to_parquet(
                    wave_groups.applyInArrow(builder, SHARD_STATS_SCHEMA),
                    f"{folder}/shards/{wave}",
                )
        return cls(spark, folder)

    def shards(self) -> DataFrame:
        """Return the number of training tokens and stored n-grams in each shard."""
        return self.spark.read.schema(SHARD_STATS_SCHEMA).parquet(
            f"{self.folder}/shards", recursiveFileLookup=True
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with the log10 probability of its text (``score``) and its ``perplexity``.

        ``n_known`` is how many of its ``n_tokens`` appear in the training corpus, whose size is ``train_tokens``.
        ``base_score`` is the log10 probability under an add-one unigram baseline. A null or empty text consists of the
        end token only. Duplicate rows count once, rows with a null id are dropped, and other columns are ignored.
        """
        distribute_package(self.spark)
        texts = select_texts(docs)
        vocabulary = Vocabulary(self.folder)
        terms = [
            self._unigram_terms(texts),
            self._context_steps(texts, vocabulary.n_tokens),
        ]
        sums = union_all(terms).groupBy("doc_id")
        sums = sums.agg(
            F.expr("sum(n_tokens) div sum(copies) AS n_tokens"),
            F.expr("sum(n_known) div sum(copies) AS n_known"),
            F.expr("sum(base) / sum(copies) AS base"),
            F.expr(
                f"(sum(score) + sum(steps) * {QUANTISATION_STEP}D) / sum(copies) AS score"
            ),
        )
        return sums.selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            f"{vocabulary.n_tokens}L AS train_tokens",
            f"base - n_tokens * log10({vocabulary.n_tokens + vocabulary.n_distinct + 1}) AS base_score",
            "score",
            "power(10, -score / n_tokens) AS perplexity",
        )

    def _unigram_terms(self, texts: DataFrame) -> DataFrame:
        """Return each document's context-independent score terms, summed over its duplicate rows (``copies``)."""
        rare_words = self.spark.read.schema(RARE_WORDS_SCHEMA).parquet(
            f"{self.folder}/rare_words"
        )
        with Scratch(self.spark, "word-terms") as scratch:
            frequent_terms = scratch.table(
                texts.mapInArrow(
                    partial(_compute_word_terms, self.folder), WORD_TERMS_SCHEMA
                )
            )
            rare_terms = frequent_terms.selectExpr(
                "doc_id", "explode(rare) AS word"
            ).join(rare_words, "word")
            rare_terms = rare_terms.selectExpr(
                "doc_id",
                "1 AS n_known",
                "log10(n + 1) AS base",
                "log10(weight) AS score",
            )
            terms = union_all(
                [frequent_terms.drop("rare").withColumn("copies", F.lit(1)), rare_terms]
            )
            sums = (
                F.sum(name).alias(name) for name in terms.columns if name != "doc_id"
            )
            return materialize_to_scratch(
                terms.groupBy("doc_id").agg(*sums), "unigram-terms"
            )

    def _context_steps(self, texts: DataFrame, train_tokens: int) -> DataFrame:
        """Return each document's n-gram score contribution in quantisation steps. Skewed shards are salted."""
        n_shards = self.shards().count()
        tokens_per_task = math.ceil(
            (train_tokens + 1) / get_shuffle_partitions(self.spark)
        )
        skewed_shards = (
            self.shards()
            .selectExpr("shard", f"n_tokens div {tokens_per_task} AS salts")
            .filter("salts > 1")
        )
        requests = texts.mapInArrow(
            partial(
                _build_lookup_requests,
                self.folder,
                n_shards,
                dict(skewed_shards.collect()),
            ),
            PACKET_SCHEMA,
        )
        partial_sums = group_by_bucket(requests, n_shards).applyInArrow(
            _make_lookup_handler(self.folder, n_shards), PACKET_SCHEMA
        )
        return sum_by_document(partial_sums, n_shards, "steps")


def _trigrams(words: Words, vocabulary: Vocabulary, token_at: int) -> list[np.ndarray]:
    """Return one trigram of ids per token, with that token at index ``token_at``. Texts are padded with ``START``."""
    n_texts = len(words.counts)
    token_ids = np.full(len(words.starts) + 3 * n_texts + 1, START, np.int64)
    token_ids[np.arange(len(words.starts)) + 3 * words.owners + 2] = vocabulary.ids(
        words.hashes
    )
    token_ids[words.offsets[1:] + 3 * np.arange(n_texts) + 2] = END
    starts = np.flatnonzero(token_ids != START) - token_at
    return [token_ids[shift:][starts] for shift in range(3)]


def _assign_shards(first: np.ndarray, second: np.ndarray, n_shards: int) -> np.ndarray:
    return (
        mix64(mix64(first.view(np.uint64)) + second.view(np.uint64)) % n_shards
    ).view(np.int64)


def _pack_ngrams(
    layout: RecordLayout,
    buckets: np.ndarray,
    ids: list[np.ndarray],
    *values: np.ndarray,
) -> pa.RecordBatch:
    """Pack n-grams into packets, grouped by which positions are hashed so the zero bytes of small ids compress well."""
    order = np.argsort(
        sum(
            is_hashed(column).view(np.uint8) << position
            for position, column in enumerate(ids)
        ),
        kind="stable",
    )
    return layout.packets(*(column[order] for column in (buckets, *ids, *values)))


def _sum_ngram_counts(ids: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
    """Return the id columns of the sorted distinct n-grams, followed by their summed counts."""
    order = argsort_ngrams(*to_local_ids(unique_hashed_ids(*ids), *ids))
    ids = [column[order] for column in ids]
    starts, _ = find_runs(*ids)
    return [*(column[starts] for column in ids), np.add.reduceat(counts[order], starts)]


def _count_trigrams(folder: str, n_shards: int, batches: Batches) -> Batches:
    """Pre-aggregate trigram counts within each chunk and partition them by their last two words."""
    vocabulary = Vocabulary(folder)
    for chunk in iter_chunks(batches):
        x, y, z = _trigrams(
            Words.of(chunk, WHITESPACE_LOWER_TABLE), vocabulary, token_at=2
        )
        y, z, x, counts = _sum_ngram_counts([y, z, x], np.ones(len(x), np.int64))
        yield _pack_ngrams(
            TRIGRAM_COUNT_LAYOUT, _assign_shards(y, z, n_shards), [y, z, x], counts
        )


def _make_continuation_counter(n_shards: int):
    def count_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Merge a bucket's partial counts into bigram and trigram totals, and repartition by the first two words."""
        y = z = x = counts = np.empty(0, np.int64)
        for partial_counts in TRIGRAM_COUNT_LAYOUT.stream(batches):
            y, z, x, counts = map(
                np.concatenate, zip((y, z, x, counts), partial_counts, strict=True)
            )
            y, z, x, counts = _sum_ngram_counts([y, z, x], counts)
        starts, n_predecessors = find_runs(y, z)
        bigram_counts = np.add.reduceat(counts, starts)
        # Bigrams at the start of a text have no predecessor, so use the raw count as their continuation count.
        continuations = np.where(y[starts] == START, bigram_counts, n_predecessors)
        suffix_continuations = np.repeat(continuations, n_predecessors)
        trigram_indices = np.flatnonzero(y != START)

        def pack_level(
            layout: RecordLayout,
            ids: list[np.ndarray],
            ngram_counts: np.ndarray,
            continuation_counts: np.ndarray,
        ) -> pa.RecordBatch:
            shards = _assign_shards(*ids[:2], n_shards)
            packets = _pack_ngrams(
                layout, shards, ids, ngram_counts, continuation_counts
            )
            packets = packets.append_column(
                "depth", pa.array(np.full(len(packets), len(ids)))
            )
            for n, name in ((1, "n_once"), (2, "n_twice")):
                by_shard = np.bincount(shards[ngram_counts == n], minlength=n_shards)
                packets = packets.append_column(
                    name, pa.array(by_shard[packets["bucket"].to_numpy()])
                )
            return packets

        yield pack_level(BIGRAMS, [y[starts], z[starts]], bigram_counts, continuations)
        for indices in np.array_split(
            trigram_indices, len(trigram_indices) // limits.MAX_CANDIDATE_PAIRS + 1
        ):
            yield pack_level(
                TRIGRAMS,
                [x[indices], y[indices], z[indices]],
                counts[indices],
                suffix_continuations[indices],
            )

    return count_continuations


def _estimate_discount(ngram_counts: DataFrame) -> float:
    """Estimate the trigram discount as ``n1 / (n1 + 2 n2)`` (Ney et al., 1994).

    Both counts are clamped to at least 1 to keep the discount in (0, 1).
    """
    n_once, n_twice = (
        n or 1
        for n in ngram_counts.filter("depth = 3")
        .groupBy()
        .sum("n_once", "n_twice")
        .first()
    )
    return n_once / (n_once + 2 * n_twice)


def _write_unigrams(
    bigrams: DataFrame, folder: str, vocabulary: Vocabulary, discount: float
) -> None:
    """Write each frequent word's ``UNIGRAM_LAYOUT`` statistics and its probability times its backoff weight."""
    n_ids = len(vocabulary.counts)

    def aggregate_partition(batches: Batches) -> Batches:
        # The last slot accumulates the bigrams of rare words, which are needed for the overall total.
        sums = np.zeros((3, n_ids + 1), np.int64)
        for *ids, _, continuations in BIGRAMS.stream(batches):
            first, second = (
                np.where(is_hashed(column), n_ids, column) for column in ids
            )
            sums[0] += np.bincount(second, minlength=n_ids + 1)
            sums[1] += np.bincount(first, minlength=n_ids + 1)
            np.add.at(sums[2], first, continuations)
        ids = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([ids, *sums[:, ids]], ["id", "before", "after", "total"])

    partial_stats = bigrams.mapInArrow(
        aggregate_partition, "id long, before long, after long, total long"
    )
    ids, *sums = (
        partial_stats.groupBy("id").sum("before", "after", "total").toArrow().columns
    )
    stats_by_id = np.zeros((3, n_ids + 1))
    stats_by_id[:, ids.to_numpy()] = [column.to_numpy() for column in sums]
    n_predecessors, n_successors, totals = stats_by_id[:, :n_ids]
    # Add-one smoothing: one pseudo-count per word, one for the end token, and one shared by all unknown words.
    unknown_prob = 1 / (stats_by_id[0].sum() + vocabulary.n_words + 2)
    backoffs = np.divide(
        discount * n_successors, totals, out=np.ones(n_ids), where=totals > 0
    )
    weights = (n_predecessors + 1) * unknown_prob * backoffs
    weights[START] = backoffs[START]
    arrays = {
        "before": n_predecessors,
        "after": n_successors,
        "totals": totals,
        "weights": weights,
        "unknown": np.array([unknown_prob]),
    }
    save_arrays(f"{folder}/unigrams.arrow", arrays)


def _build_rare_unigrams(
    ngrams: DataFrame, folder: str, n_shards: int, discount: float, scratch: Scratch
) -> DataFrame:
    """Return packets with the ``UNIGRAM_LAYOUT`` records of the rare words that each shard needs.

    Also writes the rare words with ``RARE_WORDS_SCHEMA``, where ``weight`` is relative to that of an unknown word.
    """

    def pack_occurrences(words: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
        rare_indices = np.flatnonzero(is_hashed(words))
        rare_indices = rare_indices[np.argsort(words[rare_indices])]
        return WORD_OCCURRENCE_LAYOUT.packets(
            words[rare_indices] % n_shards,
            words[rare_indices],
            *(column[rare_indices] for column in values),
        )

    def extract_from_bigrams(batches: Batches) -> Batches:
        for x, y, bigram_counts, continuations in BIGRAMS.stream(batches):
            shards = _assign_shards(x, y, n_shards)
            zeros = np.zeros_like(x)
            yield pack_occurrences(x, shards, zeros, continuations)
            yield pack_occurrences(y, shards, bigram_counts, zeros)

    def extract_from_trigrams(batches: Batches) -> Batches:
        for x, y, z, *_ in TRIGRAMS.stream(batches):
            yield pack_occurrences(
                z, _assign_shards(x, y, n_shards), *[np.zeros_like(z)] * 2
            )

    def aggregate_occurrences(table: pa.Table) -> pa.Table:
        word_ids, shards, counts, continuations = WORD_OCCURRENCE_LAYOUT.unpack(
            table["payload"].to_pylist()
        )
        words, word_indices = np.unique(word_ids, return_inverse=True)
        word_counts, n_predecessors, n_successors, totals = (
            np.bincount(word_indices, values).astype(np.int64)
            for values in (counts, counts > 0, continuations > 0, continuations)
        )
        _, unique_rows = np.unique(
            pack_pair_keys(shards, word_indices), return_index=True
        )
        packets = UNIGRAM_LAYOUT.packets(
            shards[unique_rows],
            *(
                column[word_indices[unique_rows]]
                for column in (words, n_predecessors, n_successors, totals)
            ),
        )
        rare_words = pa.table(
            {
                "word": words,
                "n": word_counts,
                "weight": (n_predecessors + 1) * discount * n_successors / totals,
            }
        )
        return pa.concat_tables(
            [pa.table(packets), rare_words], promote_options="default"
        )

    extractors = {2: extract_from_bigrams, 3: extract_from_trigrams}
    occurrences = union_all(
        [
            ngrams.filter(f"depth = {depth}").mapInArrow(extract, PACKET_SCHEMA)
            for depth, extract in extractors.items()
        ]
    )
    word_stats = scratch.table(
        group_by_bucket(occurrences, n_shards).applyInArrow(
            aggregate_occurrences, f"{PACKET_SCHEMA}, {RARE_WORDS_SCHEMA}"
        )
    )
    materialize_to_parquet(
        word_stats.filter("word IS NOT NULL").select("word", "n", "weight"),
        f"{folder}/rare_words",
    )
    return word_stats.filter("word IS NULL").selectExpr(
        "bucket", "payload", "1L AS depth"
    )


def _make_shard_builder(folder: str, bigram_discount: float, trigram_discount: float):
    def build_shard(table: pa.Table) -> pa.Table:
        shard = table["bucket"][0].as_py()
        unigrams = load_arrays(f"{folder}/unigrams.arrow")

        def unpack_records(layout: RecordLayout, depth: int) -> list[np.ndarray]:
            return layout.unpack(
                table.filter(pc.field("depth") == depth)["payload"].to_pylist()
            )

        hashes, *rare_stats = unpack_records(UNIGRAM_LAYOUT, 1)
        hash_order = np.argsort(hashes)
        padding = np.zeros(SMALL_ID_LIMIT + 1 - len(unigrams["totals"]))
        hashes = hashes[hash_order]
        n_predecessors, n_successors, context_totals = (
            np.concatenate([unigrams[name], padding, column[hash_order]])
            for name, column in zip(
                ("before", "after", "totals"), rare_stats, strict=True
            )
        )

        def load_sorted_ngrams(layout: RecordLayout, depth: int) -> list[np.ndarray]:
            columns = unpack_records(layout, depth)
            columns[:depth] = to_local_ids(hashes, *columns[:depth])
            order = argsort_ngrams(*columns[:depth])
            return [column[order] for column in columns]

        def compute_backoff_mass(context: np.ndarray, word: np.ndarray) -> np.ndarray:
            return (
                bigram_discount
                * n_successors[context]
                * (n_predecessors[word] + 1)
                * unigrams["unknown"]
            )

        (*bigrams, bigram_counts, continuations), (
            x,
            y,
            z,
            counts,
            suffix_continuations,
        ) = load_sorted_ngrams(BIGRAMS, 2), load_sorted_ngrams(TRIGRAMS, 3)
        parents = np.searchsorted(pack_pair_keys(*bigrams), pack_pair_keys(x, y))
        discounted_probs = (counts - trigram_discount) / bigram_counts[parents]
        backoffs = 1 - np.bincount(parents, discounted_probs, len(bigram_counts))
        bigram_probs = (
            suffix_continuations - bigram_discount + compute_backoff_mass(y, z)
        ) / context_totals[y]
        TrieShard.write(
            f"{folder}/shard-{shard}.arrow",
            hashes,
            bigrams,
            [parents, z],
            bigram_lifts=(
                1 + (continuations - bigram_discount) / compute_backoff_mass(*bigrams)
            )
            * backoffs,
            trigram_lifts=1 + discounted_probs / (backoffs[parents] * bigram_probs),
        )
        stats = (shard, int(bigram_counts.sum()), len(bigram_counts), len(counts))
        return pa.table(
            [[value] for value in stats],
            ["shard", "n_tokens", "n_bigrams", "n_trigrams"],
        )

    return build_shard


def _compute_word_terms(folder: str, batches: Batches) -> Batches:
    """Compute each text's unigram terms with rare words treated as unknown, and list them in ``rare`` for a join."""
    vocabulary = Vocabulary(folder)
    unigrams = load_arrays(f"{folder}/unigrams.arrow")
    log_counts = np.log10(vocabulary.counts + 1)
    log_weights = np.log10(unigrams["weights"])
    for chunk in iter_chunks(batches):
        words = Words.of(chunk, WHITESPACE_LOWER_TABLE)
        ids = vocabulary.ids(words.hashes)
        is_rare = is_hashed(ids)
        n_rare = np.bincount(words.owners[is_rare], minlength=len(chunk))
        base, score = (
            np.bincount(words.owners[~is_rare], log_values[ids[~is_rare]], len(chunk))
            for log_values in (log_counts, log_weights)
        )
        terms = {
            "doc_id": chunk["doc_id"],
            "n_tokens": words.counts + 1,
            "n_known": words.counts - n_rare + (vocabulary.counts[END] > 0),
            "base": base + log_counts[END],
            "score": score
            + log_weights[START]
            + log_weights[END]
            + n_rare * np.log10(unigrams["unknown"]),
            "rare": pa.ListArray.from_arrays(counts_to_offsets(n_rare), ids[is_rare]),
        }
        yield pa.record_batch(terms)


def _build_lookup_requests(
    folder: str, n_shards: int, skewed_shards: dict[int, int], batches: Batches
) -> Batches:
    vocabulary = Vocabulary(folder)
    n_salts = np.ones(n_shards, np.int32)
    n_salts[list(skewed_shards)] = list(skewed_shards.values())
    for chunk in iter_chunks(batches):
        words = Words.of(chunk, WHITESPACE_LOWER_TABLE)
        doc_ids = chunk["doc_id"].to_numpy()
        x, y, z = _trigrams(words, vocabulary, token_at=1)
        buckets = _assign_shards(x, y, n_shards)
        doc_ids = np.repeat(doc_ids, words.counts + 1)
        salted = np.flatnonzero(n_salts[buckets] > 1)
        doc_hashes = mix64(doc_ids[salted].view(np.uint64)).view(np.int64)
        buckets[salted] += n_shards * (doc_hashes % n_salts[buckets[salted]])
        yield _pack_ngrams(REQUEST_LAYOUT, buckets, [x, y, z], doc_ids)


def _make_lookup_handler(folder: str, n_shards: int):
    def handle_lookups(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = TrieShard(f"{folder}/shard-{key[0].as_py() % n_shards}.arrow")
        for *ids, doc_ids in REQUEST_LAYOUT.stream(batches):
            yield pack_partial_sums(*sum_by_key(doc_ids, shard.steps(*ids)), n_shards)

    return handle_lookups
