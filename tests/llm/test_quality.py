import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm.quality import QualityModel, fit_quality, evaluate_quality
from blotter.llm.queries import quality_verdicts
from blotter.llm.text_counts import COUNT_COLUMNS, compute_text_counts
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    records,
    make_df_from_tuples,
    read_table_records,
)

LABELS_SCHEMA = "doc_id long, quality int"


def plain_counts(text: str) -> tuple:
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text)
    lines = [line for line in text.split("\n") if word_re.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aé#\u00a0  \n\n\v", max_size=40), min_size=1, max_size=5))
def test_text_counts_match_reference(texts):
    counts = compute_text_counts(pa.array(["skipped", *texts])[1:])
    assert list(zip(*counts.values())) == list(map(plain_counts, texts))


def test_long_text_scoring_is_untruncated_memory_bounded_and_batch_invariant():
    model = QualityModel(np.random.default_rng(0).normal(size=1 << 18), 0.0)
    long_text = generate_text(1, 20_000) * 30
    texts = pa.array(["", "é", long_text, long_text + " kalo", "la la la"])
    tracemalloc.start()
    row_scores = [model.probabilities(texts[i : i + 1])[0] for i in range(len(texts))]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_scores == model.probabilities(texts).tolist() and len(
        set(row_scores)
    ) == len(texts)
    assert peak_bytes < 25 * len(long_text)


def test_handles_edge_case_rows_and_base_rule_thresholds(spark):
    def make_distinct_words(n: int) -> str:
        return " ".join(f"w{i}" for i in range(n))

    boundary_cases = {make_distinct_words(49): True, make_distinct_words(50): False}
    boundary_cases |= {
        "a " * 25 + make_distinct_words(25): False,
        "a " * 26 + make_distinct_words(25): True,
    }
    rows = make_edge_case_rows() + list(enumerate(boundary_cases, start=300))
    docs_df = documents(spark, rows)
    scored_df = evaluate_quality(
        docs_df, fit_quality(docs_df, make_df_from_tuples(spark, LABELS_SCHEMA))
    )
    expected = [(doc_id, *plain_counts(text or "")) for doc_id, text in rows]
    assert_same_rows(scored_df.select("doc_id", *COUNT_COLUMNS), expected)
    rows_by_id = {row["doc_id"]: row for row in records(scored_df)}
    assert [rows_by_id[300 + n]["base_failed"] for n in range(4)] == list(
        boundary_cases.values()
    )
    assert all(row["kept"] != row["base_failed"] for row in rows_by_id.values())


def test_handles_sparse_dirty_labels_and_empty_input(spark):
    labels_df = make_df_from_tuples(
        spark, LABELS_SCHEMA, (0, 0), (1, 1), (100, 1), (100, 1), (None, 0), (9, None)
    )
    model = fit_quality(documents(spark, make_edge_case_rows()), labels_df)
    scored_rows = records(
        evaluate_quality(documents(spark, make_edge_case_rows()), model)
    )
    assert all(0 <= row["probability"] <= 1 for row in scored_rows)
    assert records(evaluate_quality(documents(spark, []), model)) == []


def test_holdout_predictions_are_accurate_and_calibrated(spark, large_data):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_records(large_data, "labels")
    }
    holdout = [
        row
        for row in records(quality_verdicts(spark, large_data))
        if row["doc_id"] in labels and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    is_positive = np.array([labels[row["doc_id"]] == 1 for row in holdout])
    probability, base_failed, is_kept = (
        np.array([row[name] for row in holdout])
        for name in ("probability", "base_failed", "kept")
    )
    assert not is_kept[base_failed].any()
    assert (
        is_kept[is_positive & ~base_failed].mean() > 0.98
        and is_kept[~is_positive].mean() < 0.05
    )
    assert abs(probability.mean() - is_positive.mean()) < 0.01
    assert np.mean((probability - is_positive) ** 2) < 0.02
