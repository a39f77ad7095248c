import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from blotter.llm.queries import repeated_bytes
from blotter.llm.repeats import (
    SuffixSortConfig,
    remove_repeated_passages,
    find_repeated_passages,
)
from blotter.llm.suffix_runs import Run, Strings, merge
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_ids_and_texts,
    generate_text,
)
from tests.support import assert_same_rows


def reference_removal(rows: list[tuple], min_length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduped))
    return results


def run_removal(docs_df, sorting: SuffixSortConfig = SuffixSortConfig()) -> list[tuple]:
    rows = find_repeated_passages(docs_df, sorting).collect()
    return [
        (n, size, tuple(map(tuple, spans)), bytes(deduped))
        for n, size, spans, deduped in rows
    ]


def coded(strings: list[bytes]) -> Run:
    lengths = np.array(list(map(len, strings)))
    data = np.frombuffer(b"".join(strings), np.uint8)
    rows = Strings.cut(data, np.cumsum(lengths) - lengths, lengths, 6)
    return Run.from_bytes(Run.of(rows, np.zeros((len(strings), 1)), rows).to_bytes())


STRINGS = st.lists(st.sampled_from([0, 97, 255]), max_size=6).map(bytes)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(STRINGS, min_size=1).map(sorted), max_size=9))
def test_merged_runs_are_sorted_with_correct_lcp_lengths(runs):
    merged = list(merge([coded(run).suffixes() for run in runs]))
    expected = sorted(string for run in runs for string in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert [entry[1:] for entry in merged] == list(zip(expected, lcp_lengths))
    for run_index, run in enumerate(runs):
        assert [string for source, string, _ in merged if source == run_index] == run


@pytest.mark.parametrize(
    "sorting",
    [
        SuffixSortConfig(crowd_share=99),
        SuffixSortConfig(100, 150, 0.02),
        SuffixSortConfig(20, 500, 0.03),
        SuffixSortConfig(8, 999, 0),
    ],
    ids=str,
)
def test_matches_brute_force_on_random_fragments(spark, as_if_large, sorting):
    rng = random.Random(sorting.length)
    sources = [generate_text(seed, 60) for seed in range(4)] + ["ab" * 200, "\0" * 300]

    def sample_fragment() -> str:
        size = sorting.length + rng.choice([-30, -2, -1, 0, 0, 1, 40])
        return rng.choice(sources)[rng.randrange(60) :][: max(size, 3)] + rng.choice(
            "#é "
        )

    rows = [
        (n * 7 % 151 - 20, "".join(sample_fragment() for _ in range(n % 5)))
        for n in range(151)
    ]
    actual = run_removal(documents(spark, rows).repartition(5), sorting)
    assert_same_rows(actual, reference_removal(rows, sorting.length))


def test_matches_brute_force_on_edge_case_texts(spark):
    rows = list(enumerate([*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1][200_000:]]))
    assert_same_rows(run_removal(documents(spark, rows)), reference_removal(rows, 100))


def test_handles_null_and_duplicate_ids(spark):
    first, second, third = (
        generate_text(seed, 40).encode("ascii", "ignore")[:100] for seed in range(3)
    )
    rows = [
        (None, first),
        (5, first),
        (5, first),
        (5, second),
        (6, second),
        (None, third),
    ]
    actual = run_removal(
        documents(spark, [(doc_id, text.decode()) for doc_id, text in rows])
    )
    emptied_rows = [(None, 100, ((0, 100),), b""), (6, 100, ((0, 100),), b"")]
    unchanged_rows = [(doc_id, 100, (), text) for doc_id, text in [*rows[1:4], rows[5]]]
    assert_same_rows(actual, emptied_rows + unchanged_rows)


def test_deduplication_preserves_valid_utf8_and_drops_emptied_rows(spark):
    def make_docs_df(*texts: str | None):
        rows = [(doc_id, text) for doc_id, text in enumerate(texts)]
        return documents(spark, rows).withColumn("n_chars", length("text"))

    # In UTF-8, é and © share their last byte, and 🧬 and 🧪 share their first three bytes.
    passage = generate_text(1, 40)
    original = f"é{passage}🧬"
    deduped_df = remove_repeated_passages(
        make_docs_df(original, f"©{passage}🧪 and {passage}", None, "", original)
    )
    assert deduped_df.columns == make_docs_df().columns
    assert_same_rows(deduped_df, make_docs_df(original, "©🧪 and ", None, ""))


def test_removes_all_repeated_boilerplate_from_long_document(spark):
    boilerplate = f" {generate_text(1, 30)} "
    markers = [chr(0x4E00 + n) for n in range(20_000)]
    docs_df = documents(
        spark,
        [(1, boilerplate), (2, boilerplate.join(marker * 3 for marker in markers))],
    )
    expected = [(1, boilerplate), (2, "".join(marker * 3 for marker in markers))]
    assert_same_rows(remove_repeated_passages(docs_df), documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert run_removal(documents(spark, [])) == []


def test_repeated_bytes_matches_brute_force(spark, typical_data):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_removal(
            read_ids_and_texts(typical_data), 100
        )
    ]
    assert_same_rows(repeated_bytes(spark, typical_data), expected)
