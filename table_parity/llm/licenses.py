"""Detect licence names and notices in documents using an inverted index of each template's rarest words.

The template words with the highest inverse document frequency in the corpus form a small positional index, which is
broadcast-joined to every document word. A hit's position minus its template offset gives the implied template start,
and hits with the same start form one candidate. A candidate matches only if the template's key phrases are found there.
Only built-in Spark functions are used, and only hits are shuffled.
"""

import json
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_parity.llm.cluster import select_texts
from table_parity.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from table_parity.llm.words import ALPHANUMERIC_LOWER_TABLE

# Each template is indexed by the rarer half of its words, up to this limit.
RARE_WORDS = 8
# Only half of the indexed words must agree on a start, so a notice still matches after an insertion or deletion.
MIN_AGREEMENT = 0.5
# Key phrases may appear up to this many words outside the template's expected span.
SLACK_WORDS = 8

POSTINGS_TYPE = """array<struct<word: string, template: int, offset: int, bit: long, n_rare: int, slack: int, length: int,
    label: string, is_base: boolean, confidence: double, key_phrases: array<string>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*LICENSE_NAMES, *LICENSE_NOTICES),
    base_phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_words``, the ``labels`` of all matches, and a ``score`` from 0 to 1.

    Text is split on ASCII punctuation, control characters and spaces, with A-Z lowercased and words indexed from 0.
    ``n_base`` counts the matches of ``base_phrases``, ``first_word`` and ``last_word`` are their first and last start
    positions, and ``base_labels`` lists their labels. Labels are deduplicated, sorted and comma-separated. The score is
    that of the best match: its template's confidence times the fraction of its rare words at the expected positions.

    A text without matches, including a null or empty one, has empty labels, null positions and score 0. Duplicate rows
    count once, rows with a null id are dropped, and other columns are ignored.
    """
    tokenized_docs = select_texts(docs).select(
        "doc_id", _split_words(F.col("text")).alias("words")
    )
    doc_frequencies = _count_document_frequencies(
        tokenized_docs, [*base_phrases, *templates]
    )
    postings = [
        {"template": template_id, "is_base": template_id < len(base_phrases), **posting}
        for template_id, template in enumerate([*base_phrases, *templates])
        for posting in _postings(template, doc_frequencies)
    ]
    index = docs.sparkSession.range(1).select(
        F.inline(_typed_literal(postings, POSTINGS_TYPE))
    )
    base_filter = "FILTER (WHERE is_match AND is_base)"
    agg_exprs = (
        "bigint(max(n_words)) AS n_words",
        f"count(*) {base_filter} AS n_base",
        f"min(bigint(start)) {base_filter} AS first_word",
        f"max(bigint(start)) {base_filter} AS last_word",
        f"array_join(sort_array(collect_set(label) {base_filter}), ',') AS base_labels",
        "array_join(sort_array(collect_set(label) FILTER (WHERE is_match)), ',') AS labels",
        "coalesce(max(confidence * agreement) FILTER (WHERE is_match), 0) AS score",
    )
    return (
        _find_candidate_matches(tokenized_docs, index)
        .groupBy("doc_id")
        .agg(*map(F.expr, agg_exprs))
    )


def _find_candidate_matches(tokenized_docs: DataFrame, index: DataFrame) -> DataFrame:
    """Group index hits into candidates by template and start position, and flag verified ones with ``is_match``.

    The first word of each document is always kept so that documents without hits still have a row.
    """
    words = tokenized_docs.selectExpr(
        "doc_id", "words", "posexplode_outer(words) AS (place, word)"
    )
    hits = words.join(F.broadcast(index), "word", "left").filter(
        "template IS NOT NULL OR coalesce(place, 0) = 0"
    )
    passage_start = "greatest(place - offset - slack, 0)"
    template_columns = (
        "template",
        "label",
        "is_base",
        "confidence",
        "key_phrases",
        "n_rare",
    )
    hits = hits.selectExpr(
        "doc_id",
        "size(words) AS n_words",
        "place - offset AS start",
        f"concat_ws(' ', '', slice(words, {passage_start} + 1, place - offset + length + slack - {passage_start}), '') AS passage",
        "bit",
        *template_columns,
    )
    candidates = hits.groupBy(
        "doc_id", "n_words", "start", "passage", *template_columns
    ).agg(F.bit_or("bit").alias("bits"))
    is_match = f"agreement >= {MIN_AGREEMENT} AND forall(key_phrases, phrase -> contains(passage, phrase))"
    return candidates.withColumn(
        "agreement", F.expr("bit_count(bits) / n_rare")
    ).withColumn("is_match", F.expr(is_match))


def _count_document_frequencies(
    tokenized_docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, int]:
    """Count the documents containing each template word. A lower count means a higher inverse document frequency."""
    vocabulary = _typed_literal(
        sorted({word for template in templates for word in _words(template.text)}),
        "array<string>",
    )
    return dict(
        tokenized_docs.select(F.explode(F.array_intersect("words", vocabulary)))
        .groupBy("col")
        .count()
        .collect()
    )


def _postings(
    template: LicenseTemplate, doc_frequencies: Mapping[str, int]
) -> Iterator[dict]:
    words = _words(template.text)
    rarest_first = sorted(
        range(len(words)),
        key=lambda i: (doc_frequencies.get(words[i], 0), -len(words[i])),
    )
    offsets = rarest_first[: min(RARE_WORDS, math.ceil(len(words) / 2))]
    for rank, offset in enumerate(offsets):
        yield {
            "word": words[offset],
            "offset": offset,
            "bit": 1 << rank,
            "n_rare": len(offsets),
            "slack": SLACK_WORDS if template.key_phrases else 0,
            "length": len(words),
            "label": template.label,
            "confidence": template.confidence,
            "key_phrases": [
                f" {' '.join(_words(phrase))} "
                for phrase in template.key_phrases or [template.text]
            ],
        }


def _words(text: str) -> list[str]:
    return [
        word.decode()
        for word in text.encode().translate(ALPHANUMERIC_LOWER_TABLE).split()
    ]


def _split_words(text: Column) -> Column:
    """Tokenize a column like ``_words``. Translating separators to spaces is several times faster than a word regex."""
    source_bytes = bytes(
        code
        for code, replacement in enumerate(ALPHANUMERIC_LOWER_TABLE)
        if code != replacement
    )
    normalized = F.translate(
        text,
        source_bytes.decode(),
        source_bytes.translate(ALPHANUMERIC_LOWER_TABLE).decode(),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _typed_literal(value: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
