"""Reporting of holdout metrics for a model and its baseline."""

import json
import logging

from pyspark.sql import DataFrame

from blotter.storage import files
from blotter.storage.scratch import new_folder_path

log = logging.getLogger(__name__)


def report_scores(scores_df: DataFrame, model_name: str) -> dict:
    """Log a single row of metrics, save it as JSON in the shared folder, and return it."""
    spark = scores_df.sparkSession
    metrics = scores_df.collect()[0].asDict()
    path = f"{new_folder_path(spark, model_name)}/scores.json"
    files.create_text_atomically(spark, path, json.dumps(metrics))
    log.info("held-out scores of %s, also in %s: %s", model_name, path, metrics)
    return metrics
