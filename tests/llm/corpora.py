"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import table

Texts = Mapping[int, str | None]

# Null, empty, blank and very long texts, unusual whitespace and Unicode characters, and the min and max bigint ids.
EDGE_CASE_TEXTS = {
    -(2**63): "Zoë  \t Ünï\x0bcode\r\nKelvin joined \U0001f4e6",
    -5: None,
    -4: "",
    -3: " \n\t ",
    -2: "x" * 200_000,
    -1: " ".join(f"long{number * number % 30_011}" for number in range(15_000)),
    2**63 - 1: "one",
}

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "n_words",
    "count",
    "lines",
    "deleted",
    "spans",
    "label",
    "row",
    "block",
    "words",
    "a.b",
)


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def documents(
    spark: SparkSession,
    texts: Texts,
    repeated: tuple[int, ...] = (),
    unnamed: tuple = (),
) -> DataFrame:
    """Build a DataFrame of ``texts`` with extra columns whose names conflict with those the operators use.

    Each id in ``repeated`` gets a duplicate row, and each text in ``unnamed`` is added with a null id.
    """
    rows = [
        *texts.items(),
        *((doc_id, texts[doc_id]) for doc_id in repeated),
        *((None, text) for text in unnamed),
    ]
    docs_df = table(spark, "doc_id bigint, text string", *rows)
    return docs_df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def load_sample_texts(data_dir: str, table_name: str = "documents") -> dict[int, str]:
    """Load the texts of a sample table, keyed by id."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist(), strict=True)
    )
