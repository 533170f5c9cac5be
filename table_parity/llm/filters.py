"""Pipeline filter steps: each takes a DataFrame of documents and returns the retained rows with the same columns.

Rows with a null ``doc_id`` cannot be identified and are always kept. Duplicate rows are kept or dropped together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.functions.names import quoted
from table_parity.llm.cluster import (
    join_on_doc_id,
    unique_column_name,
    materialize_to_scratch,
)
from table_parity.llm.decontamination import benchmark_overlap
from table_parity.llm.jaccard import group_near_duplicates
from table_parity.llm.line_dedup import remove_repeated_lines
from table_parity.llm.positional_index import PositionalIndex
from table_parity.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.5


def drop_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop documents with a toxicity score at or above ``threshold``."""
    return _drop_rejected(docs, model.score(docs).filter(F.col("score") >= threshold))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove repeated lines from the documents and update the ``n_chars`` column if present.

    A document is dropped only if it had lines removed and nothing but whitespace remains.
    """
    temp_names = {
        name: unique_column_name(docs, name) for name in ("n_lines", "n_removed_lines")
    }
    cleaned = remove_repeated_lines(docs.withColumnsRenamed(temp_names))
    cleaned = cleaned.filter(r"n_removed_lines = 0 OR text RLIKE r'\S'")
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed_lines") > 0, text_length).otherwise(
            F.col("n_chars")
        )
        cleaned = cleaned.withColumn("n_chars", n_chars)
    restored = cleaned.drop(*temp_names).withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
    return restored.select(*map(quoted, docs.columns))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Documents with no words are all kept."""
    return _drop_rejected(
        docs, group_near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_contaminated_docs(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that ``benchmark_overlap`` flags as contaminated."""
    return _drop_rejected(
        docs,
        benchmark_overlap(PositionalIndex.build(docs), benchmark).filter(
            "contaminated"
        ),
    )


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_on_doc_id(
        docs, materialize_to_scratch(rejected.select("doc_id"), "rejected"), "anti"
    ).select(*map(quoted, docs.columns))
