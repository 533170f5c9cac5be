"""Preconfigured plans that run each operator on a directory of corpus tables, as functions of ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from table_parity.llm.decontamination import benchmark_overlap
from table_parity.llm.embedding_dedup import find_near_duplicate_vectors
from table_parity.llm.filters import TOXICITY_THRESHOLD
from table_parity.llm.jaccard import group_near_duplicates
from table_parity.llm.language_model import LanguageModel
from table_parity.llm.licenses import scan_licenses
from table_parity.llm.line_dedup import remove_repeated_lines
from table_parity.llm.mixing import (
    PLACEMENT_COLUMNS,
    mix_sources,
    compute_temperature_weights,
)
from table_parity.llm.positional_index import PositionalIndex
from table_parity.llm.substring_dedup import remove_repeated_passages
from table_parity.llm.token_counts import count_tokens
from table_parity.llm.toxicity import ToxicityModel

TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold`` of ``n_folds``. Folds are stable across runs."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, holding out one fifth of the labels for evaluation."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the number of lines removed."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training order of all documents, upsampling small sources to reduce the share of large ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, compute_temperature_weights(docs)).select(
        "doc_id", "source", *PLACEMENT_COLUMNS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    scores = LanguageModel.train(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_toxicity(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted.alias("predicted")
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings using a cosine similarity threshold of 0.93 and select one to keep per group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and include a digest of the matching items."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return benchmark_overlap(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages that duplicate an earlier document, with a digest of the rest."""
    normalised_text_expr = r"trim(regexp_replace(text, r'\s{2,}|[\t-\r]', ' '))"
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(nvl({normalised_text_expr}, ''), 256) AS kept_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the model's context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), TOKENIZER_FILE)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
