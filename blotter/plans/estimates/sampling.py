"""Reproducible stratified sampling of records for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64, year

from blotter.plans.models.staging import read_incidents


def draw_stratified_sample(
    incidents_df: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample `size` distinct IDs from each district and calendar year.

    Selecting the IDs with the smallest seeded hash makes the sample independent of input order
    and duplicates, and lets each task emit only its `size` smallest per stratum.
    """
    stratum_cols = ["police_district", "calendar_year"]
    ids_df = (
        incidents_df.select(
            "police_district", year("crime_date").alias("calendar_year"), "crime_id"
        )
        .dropna()
        .distinct()
    )
    sample_hash = xxhash64("crime_id", *stratum_cols, lit(seed))
    sample_no = row_number().over(
        Window.partitionBy(*stratum_cols).orderBy(sample_hash, "crime_id")
    )
    sampled_df = ids_df.withColumn("sample_no", sample_no).filter(
        col("sample_no") <= size
    )
    stratum_sizes_df = ids_df.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    return sampled_df.join(stratum_sizes_df, stratum_cols).select(
        *stratum_cols, "sample_no", "stratum_size", "crime_id"
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 records per district and year."""
    return draw_stratified_sample(read_incidents(spark, data_dir))
