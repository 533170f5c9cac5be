"""Test token counts computed per pre-token against tokenizer libraries run on full texts."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from table_parity.llm import plans
from table_parity.llm.token_counts import count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, load_sample_texts
from tests.samples import sort_rows, tuples

TEXT_FRAGMENTS = (
    " ",
    " ",
    " " * 19,
    "\n",
    "\t",
    "▁",
    " ",
    " ",
    "\x00",
    "the",
    "'s",
    "12",
    "é",
    "語",
    ".",
    "\U0001f4e6",
)
SPECIAL_TOKENS = ("<s>", "</s>", "<unk>", "<0x0A>", "<|endoftext|>")


def load_reference_token_counter(filename: str):
    path = str(Path(os.environ["TOKENIZER_DIR"], filename))
    if filename.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda text: len(model.encode(text))


@pytest.mark.parametrize(
    "name, entries",
    [(plans.TOKENIZER_FILE, 50), (plans.TOKENIZER_FILE, 0), ("byte_bpe_50k.json", 50)],
)
def test_counts_match_reference_tokenizer_regardless_of_lookup_table_size(
    spark, name, entries
):
    rng = random.Random(0)
    reference_counter = load_reference_token_counter(name)
    texts = EDGE_CASE_TEXTS | {
        doc_id: "".join(rng.choices([*TEXT_FRAGMENTS, *SPECIAL_TOKENS], k=doc_id % 25))
        for doc_id in range(3000)
    }
    counts_df = count_tokens(
        documents(spark, texts, repeated=(9,), unnamed=("a b",)),
        name,
        table_entries=entries,
    )
    rows = [*texts.items(), (9, texts[9]), (None, "a b")]
    assert tuples(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    )


def test_handles_empty_input_and_rejects_unsupported_tokenizer(spark):
    assert count_tokens(documents(spark, {}), plans.TOKENIZER_FILE).isEmpty()
    assert tuples(count_tokens(documents(spark, {1: None}), plans.TOKENIZER_FILE)) == [
        (1, 0, 0)
    ]
    with pytest.raises(ValueError, match="word by word"):
        count_tokens(documents(spark, {}), "word_bpe_49k.json")


def test_sample_data_counts_match_reference_without_shuffle(spark, data_dir):
    reference_counter = load_reference_token_counter(plans.TOKENIZER_FILE)
    counts_df = plans.token_counts(spark, data_dir)
    expected = [
        (doc_id, len(text.encode()), reference_counter(text))
        for doc_id, text in sorted(load_sample_texts(data_dir).items())
    ]
    assert tuples(counts_df) == [(*row, row[-1] > 4096) for row in expected]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
