import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from blotter.llm.batches import flatten_bytes
from blotter.llm.queries import token_totals
from blotter.llm.token_counts import (
    PrefixTokenCounter,
    count_tokens,
    piece_scores,
    tokens_in_prefix,
    truncate_to_budget,
)
from blotter.llm.wordwise import WordCache
from tests.llm.corpus import documents, read_ids_and_texts, make_edge_case_rows
from tests.support import assert_same_rows

MODEL_FILE = "piece_bpe_32k.model"


@cache
def loaded() -> tuple[sentencepiece.SentencePieceProcessor, PrefixTokenCounter]:
    model = Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    return tokenizer, PrefixTokenCounter(piece_scores(model))


def reference_token_count(text: str | None) -> int:
    return len(loaded()[0].encode(text or ""))


TEXT_FRAGMENTS = [
    *"aeinst.=0 \n\r\té漢🧬\x00",
    " " * 7,
    "====",
    "the",
    "ation",
    "Under",
    "при",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_token_counts_match_sentencepiece(texts):
    for text, result in zip(
        texts, loaded()[1].count(pa.array(texts)).to_pylist(), strict=True
    ):
        counts = np.frombuffer(result["token_steps"], np.int8).cumsum().tolist()
        assert counts == [
            reference_token_count(text[: n + 1]) for n in range(len(text))
        ]


def test_count_tokens_handles_edge_cases(spark):
    counts_df = count_tokens(documents(spark, make_edge_case_rows()), MODEL_FILE)
    prefix_token_count = tokens_in_prefix(col("token_steps"), lit(9))
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens", prefix_token_count),
        [
            (n, reference_token_count(text), reference_token_count((text or "")[:9]))
            for n, text in make_edge_case_rows()
        ],
    )
    assert count_tokens(documents(spark, []), MODEL_FILE).collect() == []


def test_truncation_finds_longest_prefix_with_non_monotonic_token_counts(spark):
    assert (
        reference_token_count("the internationa")
        > reference_token_count("the international")
        == 2
    )
    rows = [(1, "the international court"), (2, "a"), (3, "🧬"), (4, None)]
    truncated_df = truncate_to_budget(
        count_tokens(documents(spark, rows), MODEL_FILE), max_tokens=2
    )
    expected = [(1, "the international", 2), (2, "a", 1), (3, "", 0), (4, None, 0)]
    assert_same_rows(truncated_df.select("doc_id", "text", "n_tokens"), expected)


def test_word_cache_is_correct_after_eviction():
    word_cache = WordCache(
        lambda words: [word.upper().encode() for word in words], max_bytes=60
    )
    for texts in (
        ["ab cd ab", "", "ef"],
        ["cd gh ij kl mn op", "ab"],
        [""],
        ["x" * 99, "ab op"],
    ):
        data, offsets = flatten_bytes(pa.array(texts))
        actual = word_cache.apply(data, offsets, data[1:] == ord(" ")).to_pylist()
        assert actual == [text.upper().encode() for text in texts]


def test_token_totals_match_sentencepiece(spark, typical_data):
    counts = [
        (n, len(text.encode()), reference_token_count(text))
        for n, text in read_ids_and_texts(typical_data)
    ]
    assert_same_rows(
        token_totals(spark, typical_data), [(*row, row[2] > 4096) for row in counts]
    )
