"""Queries that run each operator on full dataset tables, summarized as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from blotter.llm.batches import null_to_empty
from blotter.llm.byte_pairs import BytePairCodec
from blotter.llm.credentials import PATTERN_KINDS, find_common_words, find_secrets
from blotter.llm.packing import pack_documents
from blotter.llm.quality import fit_quality, evaluate_quality
from blotter.llm.repeats import find_repeated_passages
from blotter.llm.search import quantize, top_inner_products
from blotter.llm.simhash import find_near_duplicates
from blotter.llm.token_counts import count_tokens
from blotter.llm.toxicity import THRESHOLD, fit_toxicity
from blotter.llm.urls import ALLOW, BLOCK, apply_url_rules
from blotter.operators.bounded import create_local_dataframe
from blotter.sources.dataset import table_path
from blotter.storage.files import literal_pattern

URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]

CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_pattern(table_path(data_dir, name)))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has fewer partitions than cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(n_cores, "doc_id")
        if docs.rdd.getNumPartitions() < n_cores
        else docs
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and add a checksum of each piece's token ids."""
    pieces = pack_documents(docs, "word_bpe_49k.json", end_id=1, sequence_length=2048)
    leading_columns = ["doc_id", "start", "length"]
    other_columns = [name for name in pieces.columns if name not in leading_columns]
    return pieces.select(
        *leading_columns, crc32("ids").alias("ids_crc32"), *other_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir))
    score = model.score(col("text"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack_for_training(read_corpus(spark, data_dir)).drop("ids")


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and its quality filter result."""
    docs = read_corpus(spark, data_dir)
    return evaluate_quality(
        docs, fit_quality(docs, read_training_labels(spark, data_dir))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern matches."""
    docs = read_corpus(spark, data_dir)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return find_secrets(docs, find_common_words(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read_corpus(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked by `URL_RULES`."""
    rules = create_local_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop("url")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate earlier passages, and hash the remaining text."""
    zero = lit(0).cast("long")
    n_removed = aggregate(
        "removed", zero, lambda total, span: total + span.end - span.start
    )
    return find_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    round_trip = BytePairCodec(spark, "byte_bpe_50k.tiktoken").round_trip(col("text"))
    docs = read_corpus(spark, data_dir).withColumn("coded", round_trip)
    ids = col("coded.ids")
    return docs.select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds `CONTEXT_TOKENS`."""
    return count_tokens(read_corpus(spark, data_dir), "piece_bpe_32k.model").select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
