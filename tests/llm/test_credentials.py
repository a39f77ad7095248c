"""Tests for secret detection and redaction. All keys and passwords are fake."""

import base64
import hashlib
import math
import random
import re
import tracemalloc
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, size

from blotter.llm.credentials import find_common_words, find_secrets, redact_secrets
from blotter.llm.guessing import BRUTE_FORCE_COST, SEGMENT_JOIN_COST, GuessCostEstimator
from blotter.llm.queries import secret_spans
from tests.llm.corpus import documents, read_ids_and_texts, make_edge_case_rows
from tests.support import assert_same_rows, records

GUESSER = GuessCostEstimator(["horse", "battery"])
HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "MADEUP00MADEUP00"


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("horseBATTERY1987", ["word", "word", "date"]),
        ("24.12.1999", ["date"]),
        ("zq8zq8zq8zq8", ["repeat"]),
        ("sdfghjkl;", ["keyboard walk"]),
        ("horse9#Xq7battery", ["word", "brute force", "word"]),
    ],
)
def test_segmentation_selects_lowest_cost_patterns(value, patterns):
    assert [segment.pattern for segment in GUESSER.segments(value)] == patterns


@settings(deadline=None)
@given(st.lists(st.sampled_from("horse 19 87 asdf x # aa Key İ".split()), max_size=7))
def test_guess_cost_is_minimum_over_all_segmentations(parts):
    value = "".join(parts)
    matches = list(GUESSER.matches(value))

    @cache
    def compute_min_cost(start: int) -> float:
        steps = [(match.end, match.cost) for match in matches if match.start == start]
        steps += [
            (start + n, n * BRUTE_FORCE_COST) for n in range(1, len(value) - start + 1)
        ]
        return min(
            (cost + SEGMENT_JOIN_COST + compute_min_cost(end) for end, cost in steps),
            default=0,
        )

    assert math.isclose(
        GUESSER.cost(value), max(compute_min_cost(0) - SEGMENT_JOIN_COST, 0)
    )


def test_long_value_is_fully_segmented_within_memory_limit():
    value = base64.b64encode(random.Random(0).randbytes(15_000)).decode()
    tracemalloc.start()
    segments = GUESSER.segments(value)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert "".join(value[segment.start : segment.end] for segment in segments) == value
    assert peak_bytes < 100 * len(value)


CASES = {
    f'é🧬 Token = "{HEX}"': [("assign", 3, 36), ("hex", 12, 36)],
    f"{HEX[:-1]} {ACCESS[:-1]} {ACCESS}": [("access", 44, 64)],
    "APIKEY:abcdef api_key=abcde": [("assign", 0, 13)],
    "token=token : abcdef": [],
    "to\u212aen=abcdef \u017fecret=abcdef": [],
    "db_pass: x7#Lq9!vRz2, and so on": [("password", 9, 20)],
    "password=abcdef!Zx9#Qw7": [("assign", 0, 15), ("password", 9, 23)],
    "see ftp://sam:Vq8zk2Lw9p@host.example": [("password", 14, 24)],
    "The password is Vq8zk2Lw9p.": [("password", 16, 26)],
    "The password is unquestionably long.": [],
    "pwd: changeme\npwd='qwerty1987'\npwd=xxxxxxxxxxxxxxxx\npwd=${VAULT_ZQ_PWD}": [],
    f"é\n\n{ACCESS}\r\n🧬 token=\nabcdef {HEX}\n": [("access", 3, 23), ("hex", 41, 65)],
    "ka " * 100_000 + ACCESS: [("access", 300_000, 300_020)],
    "secret=" + "Zx9" * 20_000: [("assign", 0, 60_007)],
}


def test_finds_expected_spans_with_no_false_positives_on_edge_cases(spark):
    rows = [*enumerate(CASES, start=1000), *make_edge_case_rows()]
    actual = [
        (row.doc_id, tuple(span[:3] for span in row.secrets))
        for row in find_secrets(documents(spark, rows)).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, tuple(CASES.get(text, ()))) for doc_id, text in rows]
    )


def test_common_corpus_words_are_not_flagged_as_passwords(spark):
    docs_df = documents(
        spark, [(1, "Zugspitze zugspitze kuh 42"), (2, "pwd: zugspitze"), (3, None)]
    )
    assert find_common_words(docs_df) == ["zugspitze", "kuh"]
    assert find_secrets(docs_df).filter(size("secrets") > 0).count() == 1
    assert (
        find_secrets(docs_df, find_common_words(docs_df))
        .filter(size("secrets") > 0)
        .count()
        == 0
    )


def test_redaction_replaces_only_secret_values(spark):
    def make_docs_df(*texts: str):
        rows = [*enumerate(texts, start=1000), *make_edge_case_rows()]
        return documents(spark, rows).withColumn("n_chars", length("text"))

    input_df = make_docs_df(
        f'é🧬 token = "{HEX}" and {ACCESS}', f"{HEX}{ACCESS} é", "pwd: x7#Lq9!vRz2"
    )
    expected_df = make_docs_df(
        'é🧬 token = "[REDACTED]" and [REDACTED]', "[REDACTED] é", "pwd: [REDACTED]"
    )
    assert redact_secrets(input_df).columns == input_df.columns
    assert_same_rows(redact_secrets(input_df), expected_df)
    assert (
        redact_secrets(
            documents(spark, []), find_common_words(documents(spark, []))
        ).count()
        == 0
    )


def test_redacts_every_key_in_long_document(spark):
    docs_df = documents(spark, [(1, "".join(f"é {n:024x}\n" for n in range(100_000)))])
    assert_same_rows(
        redact_secrets(docs_df), documents(spark, [(1, "é [REDACTED]\n" * 100_000)])
    )


def test_secret_spans_matches_regex_reference(spark, typical_data):
    assign_regex = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_regex, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    rows_by_id = {
        row["doc_id"]: row for row in records(secret_spans(spark, typical_data))
    }
    for doc_id, text in read_ids_and_texts(typical_data):
        spans = [
            (kind, *match.span())
            for kind, pattern, min_length in rules
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        ]
        expected_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        row = rows_by_id[doc_id]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(","))
    assert any(row["spans"] for row in rows_by_id.values())
