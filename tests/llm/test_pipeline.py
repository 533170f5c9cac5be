"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words
from tests.samples import collect_dicts, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_lines string, score string"
FOOTER = "This footer is made up for the test."


def write_tables(
    spark,
    output_dir,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> None:
    sources = ("web", "web", "books", None)
    rows = [
        (doc_id, text, None, sources[i % 4], text and len(text) or None, "mine", "mine")
        for i, (doc_id, text) in enumerate(texts)
    ]
    table(spark, DOCUMENTS_SCHEMA, *rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, "doc_id bigint, toxic int", *labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", *benchmark_items).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


@pytest.fixture
def outputs(monkeypatch) -> dict:
    """Return a mapping of stage name to input document IDs, populated as the pipeline runs."""
    input_ids_by_stage = {}

    def instrument_stage(name, stage):
        def run_stage(spark, docs_df, data_dir):
            assert docs_df.dtypes == table(spark, DOCUMENTS_SCHEMA).dtypes
            input_ids_by_stage[name] = {
                row["doc_id"] for row in collect_dicts(docs_df.select("doc_id"))
            }
            return stage(spark, docs_df, data_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return input_ids_by_stage


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, tmp_path, outputs
):
    clean_texts = EDGE_CASE_TEXTS | {
        doc_id: " ".join(generate_words(doc_id, 90)) for doc_id in range(100)
    }
    # The insults are synthetic test data.
    toxic_texts = {
        doc_id: " ".join([*generate_words(doc_id, 40), "stupid idiot, pathetic clown"])
        for doc_id in range(100, 125)
    }
    benchmark_text = " ".join(generate_words(1000, 20))
    injected_texts = {
        200: f"{' '.join(generate_words(200, 30))}\n{FOOTER}",
        201: f"{FOOTER}\n{' '.join(generate_words(201, 30))}",
        202: clean_texts[5],
        203: f"{clean_texts[6]} and a little more",
        204: f"{' '.join(generate_words(204, 100))} {benchmark_text}",
    }
    labels = [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(0, 125, 2)]
    texts = [
        *(clean_texts | toxic_texts | injected_texts).items(),
        (7, clean_texts[7]),
        (None, clean_texts[8]),
    ]
    write_tables(spark, tmp_path, texts, labels, [(1, benchmark_text)])

    rows = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    stage_inputs = list(outputs.values())
    assert [
        before - after for before, after in zip(stage_inputs, stage_inputs[1:])
    ] == [set(toxic_texts), {202}, {203}, {204}]
    expected_texts = clean_texts | {
        200: injected_texts[200],
        201: " ".join(generate_words(201, 30)),
        None: clean_texts[8],
    }
    first_epoch_counts = Counter(
        (row["doc_id"], row["text"]) for row in rows if row["epoch"] == 0
    )
    assert first_epoch_counts == Counter([*expected_texts.items(), (7, clean_texts[7])])
    assert sorted(row["position"] for row in rows) == list(range(len(rows)))
    assert all(
        (row["n_chars"] or 0) == len(row["text"] or "") and row["n_lines"] == "mine"
        for row in rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
