"""Field-level change statistics for cases revised by the source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from blotter.functions.times import epoch_micros
from blotter.operators.ranking import max_row_per_key
from blotter.operators.timeline import Timeline
from blotter.schemas import RECORD_FIELDS
from blotter.sources.dataset import read_changes

_VERSION_KEY = ("case_number", "updated_on")
_REVISABLE_FIELDS = [name for name in RECORD_FIELDS if name not in _VERSION_KEY]


def count_field_changes(changes_df: DataFrame) -> DataFrame:
    """Count the revisions that changed, populated or cleared each field.

    A revision is a pair of consecutive versions of a case in the typed `changes_df`.
    """

    def deduplicate_versions(df: DataFrame) -> DataFrame:
        deduplicated_df = max_row_per_key(df, _VERSION_KEY, ["id", "change_id"])
        return deduplicated_df.select(
            *_VERSION_KEY, struct(*_REVISABLE_FIELDS).alias("old")
        )

    version = epoch_micros(col("updated_on"))
    timeline = Timeline(["case_number"], version, next_after={"new": "old"})
    version_pairs_df = timeline.scan(
        changes_df.dropna(subset=_VERSION_KEY), deduplicate_versions
    )
    revisions_df = version_pairs_df.filter(col("new").isNotNull())

    def build_change_counts(field: str) -> Column:
        old = col("old")[field]
        new = col("new")[field]
        return struct(
            lit(field).alias("field"),
            count("*").alias("n_revisions"),
            count_if(~old.eqNullSafe(new)).alias("n_changed"),
            count_if(old.isNull() & new.isNotNull()).alias("n_filled"),
            count_if(old.isNotNull() & new.isNull()).alias("n_cleared"),
        )

    counts_df = revisions_df.agg(
        array(*map(build_change_counts, _REVISABLE_FIELDS)).alias("fields")
    )
    return counts_df.select(inline("fields"))


def field_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field is revised in the dataset's change records."""
    return count_field_changes(read_changes(spark, data_dir))
