"""Training data pipeline: filter, deduplicate, decontaminate and mix raw documents.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. Null or empty texts and rows without a ``doc_id`` pass every filter.
"""

from pyspark.sql import DataFrame, SparkSession

from table_parity.llm import filters
from table_parity.llm.cluster import materialize_to_scratch
from table_parity.llm.mixing import mix_sources, compute_temperature_weights
from table_parity.llm.plans import fit_toxicity, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents and labels, then drop the documents it flags."""
    return filters.drop_toxic_docs(docs, fit_toxicity(spark, docs, data_dir))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence, and drop documents that contain only duplicates."""
    return filters.without_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity threshold of 0.8 on five-word shingles)."""
    return filters.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap."""
    return filters.drop_contaminated_docs(
        docs, read_table(spark, data_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample small sources to their temperature-scaled weights and assign each row a training ``position``."""
    return mix_sources(docs, compute_temperature_weights(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``data_dir``, materializing each result in the shared scratch space."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, data_dir), name)
    return docs
