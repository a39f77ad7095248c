"""Find spelling variants of labels and codes, which the marts count as separate groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collate, count, desc, first, regexp_replace, trim

from blotter.sources.dataset import read_raw

# The raw columns that the marts and reports group by.
GROUPED_COLUMNS = (
    "primary_type",
    "location_description",
    "block",
    "beat",
    "district",
    "ward",
    "community_area",
)


def find_spelling_variants(
    raw_df: DataFrame, columns: Sequence[str] = GROUPED_COLUMNS
) -> DataFrame:
    """Return values that have a more frequent spelling in their column, with row counts for both.

    Variants differ only in letter case, Unicode form, surrounding spaces or the leading zeros of
    a number. Frequency ties are broken by choosing the lexicographically smallest spelling.
    """
    counts_df = (
        raw_df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(count("*").alias("n_rows"))
    )
    variant_window = Window.partitionBy(
        "column_name", _normalize_spelling(col("value"))
    )
    frequency_window = variant_window.orderBy(desc("n_rows"), "value")
    return counts_df.select(
        "*",
        first("value").over(frequency_window).alias("usual_value"),
        first("n_rows").over(frequency_window).alias("usual_rows"),
    ).filter(col("value") != col("usual_value"))


def _normalize_spelling(text: Column) -> Column:
    """Normalize a string so that all of its spelling variants compare equal."""
    return collate(regexp_replace(trim(text), r"\A0+(?=[0-9]+\z)", ""), "UNICODE_CI")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report variants that split a group in the marts, each with its most frequent spelling."""
    return find_spelling_variants(read_raw(spark, data_dir))
