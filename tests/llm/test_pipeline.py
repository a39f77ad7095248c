import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import generate_text
from tests.llm.test_packing import WORD_BPE, reference_encoder, unpack_ids
from tests.support import records

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})


def write_dataset(data_dir, texts: dict[int, str | None], toxic: dict[int, int]) -> str:
    docs = [
        {"doc_id": n, "text": text, "n_chars": len(text or "")}
        for n, text in texts.items()
    ]
    labels = [{"doc_id": doc_id, "toxic": label} for doc_id, label in toxic.items()]
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    # The toxic term and the secret token are synthetic test data.
    clean = {n: generate_text(n, 60) for n in range(200)} | {
        200: generate_text(200, 3000),
        201: None,
    }
    toxic = {n: f"{generate_text(n, 60)} snarfy" for n in range(300, 360)}
    dirty = {
        400: clean[200] + " more",
        401: f"{generate_text(401, 99)}#{clean[7]}#",
        402: "token = 'Zx81kQpw77' " + generate_text(402, 60),
    }
    labels = dict.fromkeys(range(200), 0) | dict.fromkeys(range(300, 350), 1)
    pieces_df = corpus_pipeline.run(
        spark, write_dataset(tmp_path, clean | toxic | dirty, labels)
    )

    actual = {}
    for piece in records(pieces_df.orderBy("start")):
        actual.setdefault(piece["doc_id"], []).extend(unpack_ids(piece["ids"]))
    sanitized = {
        401: f"{generate_text(401, 99)}##",
        402: "token = '[REDACTED]' " + generate_text(402, 60),
    }
    encode = reference_encoder(WORD_BPE)
    assert actual == {
        doc_id: encode(text) for doc_id, text in (clean | sanitized).items()
    }


def test_filter_stages_preserve_schema_on_empty_input(spark, tmp_path):
    data_dir = write_dataset(tmp_path, {}, {})
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered_dfs, final_df = [
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [(df.dtypes, df.count()) for df in filtered_dfs] == [(docs_df.dtypes, 0)] * 4
    assert final_df.count() == 0
