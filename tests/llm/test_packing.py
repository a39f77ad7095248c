import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from blotter.llm.hilbert import hilbert_keys
from blotter.llm.packing import pack_documents, assemble_sequences
from blotter.llm.queries import packed_pieces
from tests.llm.corpus import (
    documents,
    read_ids_and_texts,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, records

WORD_BPE = "word_bpe_49k.json"


def reference_encoder(filename: str):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{filename}")
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_packs_edge_case_rows_without_gaps(spark, name):
    pieces_df = pack_documents(
        documents(spark, make_edge_case_rows()), name, end_id=1, sequence_length=100
    )
    position, rebuilt = 0, []
    for piece in records(pieces_df.orderBy("sequence_id", "offset")):
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 100)
        assert (
            0
            < piece["length"]
            == len(unpack_ids(piece["ids"]))
            <= 100 - piece["offset"]
        )
        position += piece["length"]
        if piece["start"] == 0:
            rebuilt.append([piece["doc_id"], piece["doc_tokens"]])
        assert piece["start"] == len(rebuilt[-1]) - 2
        rebuilt[-1] += unpack_ids(piece["ids"])
    encode = reference_encoder(name)
    assert_same_rows(
        rebuilt,
        [(n, len(ids := encode(text)), *ids) for n, text in make_edge_case_rows()],
    )

    sequences = records(assemble_sequences(pieces_df).orderBy("sequence_id"))
    assert all(sum(row["lengths"]) == 100 for row in sequences[:-1])
    all_ids = [token for row in rebuilt for token in row[2:]]
    assert unpack_ids(b"".join(row["ids"] for row in sequences)) == all_ids


def test_packs_similar_documents_together_regardless_of_partitioning(spark, configure):
    topics = ["cat dog cow hen pig", "red blue green pink grey", "oak elm ash pine fir"]
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices(topics[n % 3].split(), k=200))) for n in range(90)]
    rows += [(n, rows[0][1]) for n in range(90, 270, 3)]

    def pack_and_collect() -> list[dict]:
        pieces_df = pack_documents(documents(spark, rows), WORD_BPE, end_id=1)
        return records(pieces_df.orderBy("sequence_id", "offset"))

    pieces = pack_and_collect()
    assert len(list(itertools.groupby(piece["doc_id"] % 3 for piece in pieces))) < 10
    assert pieces == sorted(pieces, key=lambda piece: piece["curve_key"])
    configure({"spark.sql.shuffle.partitions": "3"})
    assert pack_and_collect() == pieces


def test_long_duplicate_documents_do_not_skew_partitions(spark):
    rows = [(n, generate_text(n, 3)) for n in range(1000)] + [
        (n, "ox " * 1000) for n in range(1000, 1060)
    ]
    pieces_df = pack_documents(
        documents(spark, rows), WORD_BPE, end_id=1, range_tokens=4000
    )
    partition_sizes = (
        pieces_df.groupBy(spark_partition_id())
        .agg(F.sum("length").alias("tokens"))
        .collect()
    )
    assert max(row.tokens for row in partition_sizes) < 2 * 4000
    assert_same_rows(
        pieces_df, pack_documents(documents(spark, rows), WORD_BPE, end_id=1)
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(documents(spark, []), WORD_BPE, end_id=1)
        ).collect()
        == []
    )


def test_packed_token_ids_match_reference_tokenizer(spark, small_data):
    encode = reference_encoder(WORD_BPE)
    ids_by_doc = {
        doc_id: np.array(encode(text), "<u4")
        for doc_id, text in read_ids_and_texts(small_data)
    }
    pieces = records(packed_pieces(spark, small_data))
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, ids_by_doc.values())
    )
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(expected_ids.tobytes())
