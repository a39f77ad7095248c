"""Case version history, rebuilt from the raw table and the change feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    greatest,
    lead,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from blotter.functions.ratios import percent
from blotter.functions.times import day_literal, epoch_micros
from blotter.operators.ranking import max_row_per_key
from blotter.operators.timeline import Timeline
from blotter.sources.dataset import (
    list_delivery_days,
    read_changes,
    read_raw,
    read_table,
)
from blotter.storage.scratch import new_folder_path
from blotter.storage.table import Table

TRACKED_COLUMNS = ("id", "date", "primary_type", "arrest")

# When deduplicating a version, prefer stored rows to feed records, then the greatest values.
_DEDUP_ORDER = ("is_stored", *TRACKED_COLUMNS)


def union_version_records(raw_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Union stored rows and feed records, dropping any with a null case number or `updated_on`."""
    columns = ("case_number", "updated_on", *TRACKED_COLUMNS)
    stored_df = raw_df.select(*columns, lit(True).alias("is_stored"))
    feed_df = changes_df.select(*columns, lit(False).alias("is_stored"))
    return stored_df.unionByName(feed_df).dropna(subset=["case_number", "updated_on"])


def build_version_history(versions_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from `union_version_records`, keyed by case and `updated_on`."""

    def deduplicate_versions(df: DataFrame) -> DataFrame:
        return max_row_per_key(
            df, ["case_number", "updated_on"], _DEDUP_ORDER, lit(1).alias("one")
        )

    timeline = Timeline(
        ["case_number"],
        epoch_micros(col("updated_on")),
        sum_before={"earlier_versions": "one"},
        next_after={"valid_to": "updated_on"},
    )
    return timeline.scan(versions_df, deduplicate_versions).select(
        "case_number",
        (col("earlier_versions") + 1).cast("int").alias("version_no"),
        col("updated_on").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *TRACKED_COLUMNS,
    )


def summarize_reclassifications(versions_df: DataFrame) -> DataFrame:
    """Count revised cases by the offense types of their first and latest versions.

    A single aggregation finds both versions, which avoids sorting the intermediate ones.
    """
    updated_micros = epoch_micros(col("updated_on"))
    cases_df = versions_df.groupBy("case_number").agg(
        F.max(struct(-updated_micros, *_DEDUP_ORDER, "updated_on")).alias("first"),
        F.max(struct("updated_on", *_DEDUP_ORDER)).alias("last"),
    )
    gained_arrest = col("last.arrest") & ~col("first.arrest").eqNullSafe(True)
    first_type_total = F.sum("n_cases").over(Window.partitionBy("first_type"))
    return (
        cases_df.filter(col("first.updated_on") < col("last.updated_on"))
        .groupBy(
            col("first.primary_type").alias("first_type"),
            col("last.primary_type").alias("current_type"),
        )
        .agg(
            count("*").alias("n_cases"),
            count_if(gained_arrest).alias("n_gained_arrest"),
        )
        .withColumn("share_pct", percent(col("n_cases"), first_type_total))
    )


def monthly_totals_on(versions_df: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Count cases and arrests per month as of the start of each of the ascending `as_of_dates`.

    Versions are aggregated by validity interval before being exploded across the dates, so
    requesting more dates does not multiply case-level rows.
    """
    as_of_array = array(*map(day_literal, as_of_dates)).cast("array<date>")
    # A version takes effect at the midnight at or after it, clamped to the earliest as-of date.
    previous_microsecond = col("updated_on") - expr("INTERVAL 1 MICROSECOND")
    next_midnight = date_add(previous_microsecond.cast("date"), 1)
    dated_df = versions_df.withColumn(
        "from_day", greatest(next_midnight, array_min(as_of_array))
    )
    daily_df = max_row_per_key(
        dated_df.filter(col("from_day") <= array_max(as_of_array)),
        ["case_number", "from_day"],
        ["updated_on", *_DEDUP_ORDER],
    )
    # Each case now has at most one row per day, regardless of its number of versions.
    to_day = lead("from_day").over(
        Window.partitionBy("case_number").orderBy("from_day")
    )
    month_start = trunc(col("date").cast("date"), "month").alias("month_start")
    intervals_df = (
        daily_df.withColumn("to_day", to_day)
        .filter(col("date").isNotNull())
        .groupBy(month_start, "from_day", "to_day")
        .agg(count("*").alias("cases"), count_if("arrest").alias("arrests"))
    )
    totals_df = (
        intervals_df.select("*", posexplode(as_of_array).alias("day_no", "as_of"))
        .filter("from_day <= as_of AND (to_day IS NULL OR as_of < to_day)")
        .groupBy("day_no", "as_of", "month_start")
        .agg(
            F.sum("cases").alias("total_cases"), F.sum("arrests").alias("total_arrests")
        )
    )
    previous_date_window = (
        Window.partitionBy("month_start").orderBy("day_no").rangeBetween(-1, -1)
    )
    change = col("total_cases") - coalesce(
        F.sum("total_cases").over(previous_date_window), lit(0)
    )
    return totals_df.withColumn("case_change", when(col("day_no") > 0, change)).drop(
        "day_no"
    )


def _read_version_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_version_records(
        read_raw(spark, data_dir), read_changes(spark, data_dir)
    )


def case_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the full case version history table."""
    history_table = Table(spark, new_folder_path(spark, "case-history"))
    return history_table.replace(
        build_version_history(_read_version_records(spark, data_dir))
    ).read()


def reclassification_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offense type transitions and newly recorded arrests among revised cases."""
    return summarize_reclassifications(_read_version_records(spark, data_dir))


def monthly_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals as of each delivery day, showing restatements by late-arriving data."""
    delivery_days = list_delivery_days(read_table(spark, data_dir, "feed_changes"))
    return monthly_totals_on(_read_version_records(spark, data_dir), delivery_days)
