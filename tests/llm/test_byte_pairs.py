import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from blotter.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    Encoder,
    RankQueue,
    encode_documents,
    parse_ranks,
)
from blotter.llm.queries import byte_pair_round_trip
from tests.llm.corpus import documents, read_ids_and_texts, make_edge_case_rows
from tests.support import assert_same_rows, make_df_from_tuples

RANK_FILE = "byte_bpe_50k.tiktoken"


def reference_encoder(ranks: dict[bytes, int]):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("test", **options).encode_ordinary


def load_ranks(filename: str) -> dict[bytes, int]:
    return parse_ranks(Path(os.environ["TOKENIZER_DIR"], filename).read_bytes())


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def assert_like_the_library(request):
    ranks = load_ranks(request.param)
    encoder = Encoder(ranks)
    reference = reference_encoder(ranks)

    def assert_matches_tiktoken(texts: list[str]) -> None:
        actual = encoder.encode(pa.array(texts)).to_pylist()
        assert [
            text
            for text, ids in zip(texts, actual, strict=True)
            if ids != reference(text)
        ] == []

    return assert_matches_tiktoken


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("aest'lr.,1 \n\t\x1c\x85\u00a0\u2003é漢🧬", max_size=30), min_size=1
    )
)
def test_matches_tiktoken_on_random_text(assert_like_the_library, texts):
    assert_like_the_library(texts)


def test_matches_tiktoken_on_assigned_code_points(assert_like_the_library):
    characters = regex.findall(r"[^\p{Cn}\p{Cs}]", "".join(map(chr, range(0x40000))))
    assert_like_the_library([f"a{c}'s 1{c}'t{c}  {c}" for c in characters])


def test_matches_tiktoken_on_long_pre_tokens(assert_like_the_library):
    letters = "".join(random.Random(0).choices("etaoinshr", k=50_000))
    assert_like_the_library([letters, "a" * 50_000, "=" * 9999, " " * 9999, "0" * 9999])


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
def test_matches_tiktoken_with_out_of_order_merge_ranks(tokens, text):
    vocab = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocab)}
    assert Encoder(ranks).encode(pa.array([text])).to_pylist() == [
        reference_encoder(ranks)(text)
    ]


def test_rank_queue_pops_lowest_rank_first():
    queue = RankQueue(300_000)
    ranks = [299_999, 0, 63, 64, 4095, 4096, 262_144, 64]
    for position, rank in enumerate(ranks):
        queue.push(rank, position)
    popped = [queue.pop() for _ in set(ranks)]
    assert [rank for rank, _ in popped] == sorted(set(ranks)) and not queue
    assert popped[2] == (64, [3, 7])


def test_edge_case_rows_round_trip(spark):
    codec = BytePairCodec(spark, RANK_FILE)
    reference = reference_encoder(load_ranks(RANK_FILE))
    encoded_df = encode_documents(documents(spark, make_edge_case_rows()), codec)
    actual = encoded_df.select("*", codec.decode(col("ids"))).collect()
    assert_same_rows(
        [(doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in actual],
        [
            (n, tuple(reference(text or "")), (text or "").encode())
            for n, text in make_edge_case_rows()
        ],
    )
    assert encode_documents(documents(spark, []), codec).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = make_df_from_tuples(
        spark, "ids array<int>", (None,), ([],), ([64, None, -5, 10**6, 65],)
    )
    decoded_df = ids_df.select(BytePairCodec(spark, RANK_FILE).decode(col("ids")))
    assert_same_rows(decoded_df, [(b"",), (b"",), (b"ab",)])


def test_byte_pair_round_trip_matches_tiktoken(spark, small_data):
    encode = reference_encoder(load_ranks(RANK_FILE))
    expected = []
    for doc_id, text in read_ids_and_texts(small_data):
        hash_inputs = " ".join(map(str, ids := encode(text))), text
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(byte_pair_round_trip(spark, small_data), expected)
