"""Line-level deduplication: remove runs of lines seen earlier in the corpus, such as menus, footers and copied text.

Every line that occurs more than once gets an id. Unique lines cannot be part of a repeat, so they split documents
into segments of line ids. The segments are deduplicated and indexed in a suffix array, whose intervals give the longest
earlier match of the run starting at each line. Only built-in Spark functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.llm.cluster import (
    Scratch,
    join_on_doc_id,
    unique_column_name,
    select_texts,
    materialize_to_scratch,
)
from table_parity.llm.suffix_array import SuffixArray
from table_parity.operators.joins import join_aggregated

MIN_LINES = 1
MIN_CHARS = 1

SPLIT_LINES_EXPR = r"split(text, '\n')"
PREVIOUS_END_EXPR = """max(first_line + n_lines) OVER (
    PARTITION BY doc_id ORDER BY first_line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove the lines found by ``find_repeated_line_runs`` from ``docs``, and add ``n_lines`` and ``n_removed_lines``.

    No rows are dropped. A text with all its lines removed becomes empty, and a null text stays null; null and empty
    texts have zero lines. Rows with a null ``doc_id`` are unchanged. Other columns pass through, except that existing
    ``n_lines`` and ``n_removed_lines`` columns are overwritten.
    """
    deleted_col = unique_column_name(docs, "deleted")
    lines_col = unique_column_name(docs, "lines")
    runs = find_repeated_line_runs(docs, min_lines, min_chars).selectExpr(
        "doc_id",
        f"sequence(greatest(first_line, {PREVIOUS_END_EXPR}), first_line + n_lines - 1) AS numbers",
    )
    deletions = materialize_to_scratch(
        runs.groupBy("doc_id").agg(
            F.flatten(F.collect_list("numbers")).alias(deleted_col)
        ),
        "deletions",
    )
    retained_lines_expr = f"transform(array_except(sequence(0L, size({lines_col}) - 1), {deleted_col}), number -> {lines_col}[number])"
    column_exprs = {
        "n_lines": f"bigint(if(text != '', size({lines_col}), 0))",
        "n_removed_lines": f"bigint(nvl2({deleted_col}, size({deleted_col}), 0))",
        "text": rf"if({deleted_col} IS NULL OR text IS NULL, text, array_join({retained_lines_expr}, '\n'))",
    }
    docs_with_deletions = join_on_doc_id(docs, deletions).withColumn(
        lines_col, F.expr(SPLIT_LINES_EXPR)
    )
    return docs_with_deletions.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop(deleted_col, lines_col)


def find_repeated_line_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Find the maximal runs of lines that also start earlier in the same document or in one with a smaller ``doc_id``.

    Lines are split on line feeds, numbered from 0 and compared exactly by a 128-bit digest. A run must have at least
    ``min_lines`` lines and ``min_chars`` characters, excluding line feeds and whitespace-only lines. The defaults accept
    every non-blank run, so a blank line is only included as part of a longer run. The result has ``doc_id``,
    ``first_line``, ``n_lines``, ``n_chars`` and the first occurrence's location, ``source_doc_id`` and ``source_line``.

    Duplicate rows are treated as one document, not as copies of each other. Rows with a null id or text are ignored.
    """
    with Scratch(docs.sparkSession, "lines") as scratch:
        segments = _group_consecutive_lines(_find_repeated_lines(docs, scratch))
        segments = scratch.table(
            segments.filter(f"size(lines) >= {min_lines} AND n_chars >= {min_chars}")
        )
        first_occurrences = segments.groupBy("digest").agg(
            F.min(F.struct("doc_id", "first_line")).alias("origin")
        )
        segments = scratch.table(
            join_aggregated(segments, first_occurrences, ["digest"])
        )
        is_first = F.expr("origin = struct(doc_id, first_line)")
        symbols = scratch.table(_build_symbol_sequence(segments.filter(is_first)))
        runs = _locate_repeats(
            SuffixArray(symbols, scratch).previous_repeats(), symbols
        )
        runs = runs.union(_find_duplicate_segments(segments.filter(~is_first), runs))
        runs = runs.filter(f"n_lines >= {min_lines} AND n_chars >= {min_chars}")
        is_maximal = F.expr(f"first_line + n_lines > coalesce({PREVIOUS_END_EXPR}, 0)")
        return materialize_to_scratch(
            runs.withColumn("is_maximal", is_maximal)
            .filter("is_maximal")
            .drop("is_maximal"),
            "line-runs",
        )


def _find_repeated_lines(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return every occurrence of each duplicated line. Identical lines share a ``line_id``."""
    lines = (
        select_texts(docs)
        .filter("text != ''")
        .selectExpr("doc_id", f"posexplode({SPLIT_LINES_EXPR}) AS (number, line)")
    )
    digest_exprs = ("xxhash64(line) AS high", "xxhash64(1, line) AS low")
    n_chars_expr = r"if(line RLIKE r'\S', length(line), 0) AS n_chars"
    lines = scratch.table(
        lines.selectExpr(
            "doc_id", "bigint(number) AS number", n_chars_expr, *digest_exprs
        )
    )
    duplicate_digests = lines.groupBy("high", "low").count().filter("count > 1")
    line_ids = scratch.table(
        duplicate_digests.selectExpr(
            "high", "low", "monotonically_increasing_id() AS line_id"
        )
    )
    return lines.join(line_ids, ["high", "low"])


def _group_consecutive_lines(lines: DataFrame) -> DataFrame:
    """Group each document's consecutive ``lines`` into segments, one per row. Identical segments share a ``digest``."""
    lines = lines.repartition("doc_id").groupBy("doc_id", "number")
    lines = lines.agg(
        F.min("line_id").alias("line_id"),
        F.min_by("n_chars", "line_id").alias("n_chars"),
    ).selectExpr(
        "*",
        "number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS stretch",
        "sum(n_chars) OVER (PARTITION BY doc_id ORDER BY number) - n_chars AS chars_before",
    )
    segments = lines.groupBy("doc_id", "stretch").agg(
        F.expr("min(number) AS first_line"),
        F.expr("sum(n_chars) AS n_chars"),
        F.expr(
            "sort_array(collect_list(struct(number, line_id, chars_before))) AS lines"
        ),
    )
    return segments.selectExpr("*", "unhex(md5(string(lines.line_id))) AS digest").drop(
        "stretch"
    )


def _build_symbol_sequence(segments: DataFrame) -> DataFrame:
    """Flatten ``segments`` into line ids positioned in corpus order, ending each segment with a unique sentinel."""
    sentinel_expr = "named_struct('number', NULL, 'line_id', NULL, 'chars_before', lines[0].chars_before + n_chars)"
    lines = segments.orderBy("doc_id", "first_line").selectExpr(
        "doc_id", f"inline(concat(lines, array({sentinel_expr})))"
    )
    indexed_lines = lines.withColumn("place", F.monotonically_increasing_id())
    return indexed_lines.selectExpr(
        "place",
        "coalesce(line_id, -1 - place) AS symbol",
        "doc_id",
        "number",
        "chars_before",
    )


def _locate_repeats(repeats: DataFrame, symbols: DataFrame) -> DataFrame:
    """Map suffix array repeats back to document ids, line numbers and character counts."""
    ends = symbols.selectExpr("place AS end_place", "chars_before AS chars_through")
    sources = symbols.selectExpr(
        "place AS source", "doc_id AS source_doc_id", "number AS source_line"
    )
    located_repeats = (
        repeats.join(sources, "source")
        .join(ends, F.expr("place + length = end_place"))
        .join(symbols, "place")
    )
    return located_repeats.selectExpr(
        "doc_id",
        "number AS first_line",
        "length AS n_lines",
        "chars_through - chars_before AS n_chars",
        "source_doc_id",
        "source_line",
    )


def _find_duplicate_segments(segments: DataFrame, runs: DataFrame) -> DataFrame:
    """Convert segments that duplicate an earlier segment into runs.

    The source is that earlier segment, unless an entry in ``runs`` covers all of it, in which case its source is used.
    """
    run_sources = runs.selectExpr(
        "struct(doc_id, first_line) AS origin",
        "n_lines",
        "source_doc_id",
        "source_line",
    )
    return (
        segments.withColumn("n_lines", F.size("lines"))
        .join(run_sources, ["origin", "n_lines"], "left")
        .selectExpr(
            "doc_id",
            "first_line",
            "n_lines",
            "n_chars",
            "coalesce(source_doc_id, origin.doc_id)",
            "coalesce(source_line, origin.first_line)",
        )
    )
