"""Feed record normalization, the first step of every load."""

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.dataset import read_changes


def normalize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all change feed records, cleaned and with timestamps and coordinates parsed.

    Unparseable values become null; their records are retained.
    """
    return read_changes(spark, data_dir)
