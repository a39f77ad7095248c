"""Size-limited sampling of labelled documents for classifier training."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, octet_length, xxhash64

from blotter.llm.batches import null_to_empty
from blotter.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class TrainingSample:
    """Labelled rows in a deterministic, pseudorandom order."""

    features: pa.ChunkedArray
    labels: np.ndarray
    # Sample weights with mean 1 that restore the class proportions of the full label set.
    weights: np.ndarray


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    extract_features: Callable[[Column], Column],
    max_documents: int,
    max_bytes: int,
) -> TrainingSample:
    """Collect features for up to `max_documents` IDs, with at most `max_bytes` of text in total.

    `labels` has two columns: the document ID and its class, 0 or 1. Rows with a null ID or any
    other class are ignored, and an ID with both classes is labelled 1. Sampling is stratified, with
    half the quota per class, so the minority class is well represented. The sampling order depends
    only on the IDs.
    """
    valid_labels = (
        labels.toDF("doc_id", "label")
        .where(col("doc_id").isNotNull() & col("label").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
    )
    with scratch_scope():
        valid_labels = materialize(valid_labels, "labels")
        class_counts = valid_labels.agg(
            *(count_if(col("label") == label) for label in (0, 1))
        ).first()
        negatives, positives = (
            _sample_class(valid_labels, label, max_documents // 2) for label in (0, 1)
        )
        texts = docs.select("doc_id", null_to_empty("text").alias("text"))
        sample_df = materialize(
            texts.join(broadcast(negatives.union(positives)), "doc_id"), "sample"
        )
        table = (
            _limit_to_byte_budget(sample_df, max_bytes)
            .repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")
            .select(
                "label",
                "draw",
                xxhash64("text").alias("tie"),
                extract_features(col("text")),
            )
            .toArrow()
            .sort_by([("draw", "ascending"), ("tie", "ascending")])
        )
    classes = table["label"].to_numpy()
    weights = (
        np.array(class_counts) / np.maximum(np.bincount(classes, minlength=2), 1)
    )[classes]
    return TrainingSample(
        table.columns[-1], classes, weights * len(weights) / max(weights.sum(), 1)
    )


def _sample_class(labels: DataFrame, label: int, max_rows: int) -> DataFrame:
    return labels.where(col("label") == label).orderBy("draw").limit(max_rows)


def _limit_to_byte_budget(sample_df: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the first documents of each class, in sampling order, within half of `max_bytes`."""
    sample_df = sample_df.where(octet_length("text") <= max_bytes // 4)
    sizes = sample_df.groupBy("label", "draw").agg(
        F.sum(octet_length("text")).alias("size")
    )
    sizes = sizes.toArrow().sort_by("draw").to_pandas()
    over_budget = sizes[sizes.groupby("label")["size"].cumsum() > max_bytes // 2]
    for label, cutoff in over_budget.groupby("label")["draw"].min().items():
        sample_df = sample_df.where((col("label") != label) | (col("draw") < cutoff))
    return sample_df


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def prior_logit(sample: TrainingSample) -> float:
    """Return the prior log-odds of class 1, or 0 for an empty sample."""
    negative_weight, positive_weight = np.bincount(sample.labels, sample.weights, 2)
    return float(np.log((positive_weight + 1) / (negative_weight + 1)))
