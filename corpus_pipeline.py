"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the dataset directory. Its
result is materialized as Parquet, so a failure recomputes at most one stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.credentials import find_common_words, redact_secrets
from blotter.llm.queries import pack_for_training, read_corpus, read_training_labels
from blotter.llm.repeats import remove_repeated_passages
from blotter.llm.simhash import drop_near_duplicates
from blotter.llm.toxicity import drop_toxic, fit_toxicity
from blotter.storage.scratch import materialize_step


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence."""
    return remove_repeated_passages(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys, tokens and passwords."""
    return redact_secrets(docs, find_common_words(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into segments of packed training sequences."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the dataset's documents, and return the final stage's output."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
