import random

import numpy as np
import pytest
from pyspark.sql.functions import col, length

from blotter.llm.batches import CHUNK_BYTES
from blotter.llm.queries import toxicity_scores
from blotter.llm.toxicity import drop_toxic, fit_toxicity
from blotter.llm.training import draw_sample
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    records,
    make_df_from_tuples,
    read_table_records,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def scores(docs_df, model) -> list[tuple]:
    return [
        tuple(row)
        for row in docs_df.select("doc_id", model.score(col("text"))).collect()
    ]


def test_classifies_held_out_documents(spark, large_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_records(large_data, "labels")
    }
    predictions = records(toxicity_scores(spark, large_data))
    assert len(predictions) == len(read_table_records(large_data, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in predictions)
    held_out = [
        row for row in predictions if row["held_out"] and row["doc_id"] in labels
    ]
    positive_rates = {
        label: np.mean(
            [row["predicted"] for row in held_out if labels[row["doc_id"]] == label]
        )
        for label in (0, 1)
    }
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85


def test_learns_pairwise_interactions_that_a_linear_model_cannot(spark):
    # Synthetic XOR data: each word is an insult to one fictional group and praise to the other.
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(1500):
        word, group = rng.randrange(2), rng.randrange(2)
        text = f"{['snarfy', 'blurgy'][word]} {generate_text(doc_id, 6)} {['zorbs', 'quills'][group]}"
        rows.append((doc_id, text))
        labels.append((doc_id, word ^ group))
    docs_df = documents(spark, rows)
    train_labels_df = make_df_from_tuples(spark, LABELS_SCHEMA, *labels[:1200])

    def compute_accuracy(rank: int) -> float:
        scores_by_id = dict(
            scores(docs_df, fit_toxicity(docs_df, train_labels_df, rank=rank))
        )
        return np.mean(
            [(scores_by_id[doc_id] >= 0.5) == label for doc_id, label in labels[1200:]]
        )

    assert compute_accuracy(rank=8) > 0.95
    assert compute_accuracy(rank=0) < 0.7


def test_detects_single_insult_when_training_texts_contain_several(spark):
    # Synthetic insults for this test.
    insults = "snarf blurg gronk twerb flumx drizk quonk vrell".split()
    sample = random.Random(0).sample
    rows = [
        (n, " ".join([generate_text(n, 30), *sample(insults, 3 * (n < 80))]))
        for n in range(600)
    ]
    labels_df = make_df_from_tuples(
        spark, LABELS_SCHEMA, *[(n, int(n < 80)) for n in range(600)]
    )
    clean_rows = [(n, generate_text(n, 30)) for n in range(600, 700)]
    toxic_rows = [
        (n, f"{generate_text(n, 30)} {insult}")
        for n, insult in enumerate(insults, start=700)
    ]
    filtered_df = drop_toxic(
        documents(spark, clean_rows + toxic_rows),
        fit_toxicity(documents(spark, rows), labels_df),
    )
    assert_same_rows(filtered_df, documents(spark, clean_rows))


def test_detects_insult_with_unseen_suffix_but_not_benign_words_with_same_prefix(spark):
    # Synthetic words: "blurgsnarf" is an insult; "blurgsnoodle" and "blurgsnatchery" are benign.
    def make_rows(ids: range, stems: list[str], suffixes: list[str]) -> list[tuple]:
        choice = random.Random(0).choice
        return [
            (n, f"{generate_text(n, 30)} {choice(stems)}{choice(suffixes)}")
            for n in ids
        ]

    benign_stems = ["blurgsnoodle", "blurgsnatchery"]
    train_suffixes = ["s", "ed", "ing", "er"]
    test_suffixes = ["ly"]
    rows = make_rows(range(60), ["blurgsnarf"], train_suffixes) + make_rows(
        range(60, 400), benign_stems, train_suffixes
    )
    labels_df = make_df_from_tuples(
        spark, LABELS_SCHEMA, *[(n, int(n < 60)) for n in range(400)]
    )
    clean_rows = make_rows(range(400, 420), benign_stems, test_suffixes)
    docs_df = documents(
        spark, clean_rows + make_rows(range(420, 440), ["blurgsnarf"], test_suffixes)
    )
    filtered_df = drop_toxic(docs_df, fit_toxicity(documents(spark, rows), labels_df))
    assert_same_rows(filtered_df, documents(spark, clean_rows))


@pytest.fixture(scope="module")
def model(spark):
    # "Snarfy" is a synthetic insult for these tests.
    rows = [(n, generate_text(n, 40) + " Snarfy!" * (n % 4 == 0)) for n in range(400)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (0, 1), (9999, 1)]
    labels_df = make_df_from_tuples(
        spark,
        LABELS_SCHEMA,
        *[(n, int(n % 4 == 0)) for n in range(400)],
        *edge_case_labels,
    )
    return fit_toxicity(
        documents(spark, [*rows, (3, None), (None, "snarfy")]), labels_df
    )


def test_scores_edge_cases_and_keeps_clean_rows_unchanged(spark, model):
    toxic_rows = [
        (200, generate_text(7, 40) + " “SNARFY”"),
        (None, "ka " * 50_000 + "snarfy"),
    ]
    docs_df = documents(spark, make_edge_case_rows() + toxic_rows)
    assert all(0 <= score <= 1 for _, score in scores(docs_df, model))
    assert_same_rows(
        drop_toxic(docs_df, model), documents(spark, make_edge_case_rows())
    )


def test_score_is_independent_of_chunk_boundaries(spark, model):
    text = f"snarfy {generate_text(7, 40)} «hé» snarfy"
    docs_df = documents(
        spark, [(0, text), *((n, " " * (CHUNK_BYTES - n) + text) for n in (3, 99))]
    )
    assert len({score for _, score in scores(docs_df, model)}) == 1


def test_flags_nothing_without_labels_or_documents(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    empty_df = documents(spark, [])
    assert {
        score
        for _, score in scores(
            docs_df, fit_toxicity(docs_df, make_df_from_tuples(spark, LABELS_SCHEMA))
        )
    } == {0}
    assert (
        drop_toxic(
            docs_df,
            fit_toxicity(empty_df, make_df_from_tuples(spark, LABELS_SCHEMA, (1, 1))),
        ).count()
        == 19
    )
    assert (
        drop_toxic(
            docs_df,
            fit_toxicity(docs_df, make_df_from_tuples(spark, LABELS_SCHEMA, (0, 0))),
        ).count()
        == 19
    )
    assert scores(empty_df, model) == []


def test_sample_respects_limits_and_weights_preserve_class_priors(spark):
    docs_df = documents(spark, [(n, "x" * 100) for n in range(1000)])
    labels_df = make_df_from_tuples(
        spark, LABELS_SCHEMA, *[(n, int(n < 100)) for n in range(1000)]
    )
    count_limited = draw_sample(
        docs_df, labels_df, length, max_documents=60, max_bytes=10**6
    )
    size_limited = draw_sample(
        docs_df, labels_df, length, max_documents=600, max_bytes=2000
    )
    assert np.bincount(count_limited.labels).tolist() == [30, 30]
    assert np.bincount(size_limited.labels).tolist() == [10, 10]
    assert np.average(
        count_limited.labels, weights=count_limited.weights
    ) == pytest.approx(0.1)
