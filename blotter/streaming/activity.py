"""Event-time views of incident activity: rolling district counts and per-block episodes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    explode,
    isnull,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.times import MICROS_PER_HOUR, epoch_micros, floor_div
from blotter.operators.skew import HotKeys, salted_join
from blotter.sources.dataset import read_changes, stream_changes
from blotter.storage.keyed import lookup_current_rows
from blotter.storage.scratch import new_folder_path, materialize_with_aggregate
from blotter.storage.table import split_of
from blotter.streaming.batches import MicroBatch, StreamWorkspace
from blotter.streaming.ingest import arrival_salt

WINDOWS = "windows"
REPORTS = "reports"
EPISODES = "episodes"

_EPISODE_SCHEMA = (
    "block string, first_at timestamp_ntz, last_at timestamp_ntz, n_cases bigint"
)

# Reports are partitioned into periods of this many slots, so a recount can prune partitions.
_SLOTS_PER_PERIOD = 365


def keep_district_windows(
    changes: DataFrame, home: StreamWorkspace, days: int = 7, hot: HotKeys | None = None
) -> StreamingQuery:
    """Maintain distinct case counts per district in `WINDOWS`, over windows that slide daily.

    Salted duplicates are rarely removed before reports are exploded into windows. So when the
    `hot` keys are known, as for a backlog, only those are salted. The choice of hot keys never
    affects the counts and may change between restarts.
    """
    should_salt = lit(True) if hot is None else hot.matches()
    reports_df = changes.select(
        col("district").alias("police_district"),
        col("date").cast("date").alias("day"),
        "case_number",
        zeroifnull(when(should_salt, arrival_salt("change_id"))).alias("_salt"),
    )
    window_starts = sequence(date_sub("day", days - 1), "day")
    # Deduplicate first to drop replays, or shrink hot keys, before the explode multiplies them.
    windowed_df = (
        reports_df.dropna()
        .dropDuplicates()
        .withColumn("window_start", explode(window_starts))
    )
    counts_df = (
        windowed_df.dropDuplicates(["police_district", "window_start", "case_number"])
        .groupBy("police_district", "window_start")
        .agg(
            date_add("window_start", days).alias("window_end"),
            count("*").alias("n_cases"),
        )
    )
    return home.update_in(WINDOWS, counts_df, ["police_district", "window_start"])


def sessionize_block_reports(
    changes: DataFrame, home: StreamWorkspace, gap_hours: int = 48
) -> StreamingQuery:
    """Sessionize each block's reports into `EPISODES`, splitting on gaps over `gap_hours`.

    Event time is bucketed into slots as long as the gap, so a block's reports in one slot share an
    episode. Episodes are built from slots, which limits even the busiest block to one row per gap
    interval. Only episodes affected by a batch are written, with their cases recounted from
    `REPORTS`. An episode merged into an earlier one is tombstoned with a case count of zero.
    """
    reports_table = home.table(REPORTS)
    episodes_table = home.table(EPISODES)
    gap_micros = gap_hours * MICROS_PER_HOUR

    def to_slot(time_col: str) -> Column:
        return floor_div(epoch_micros(col(time_col)), gap_micros)

    def process_batch(batch: MicroBatch) -> None:
        slotted_df = batch.rows.withColumn("slot", to_slot("date"))
        period = floor_div(col("slot"), _SLOTS_PER_PERIOD)
        rebalanced_df = (
            slotted_df.distinct()
            .withColumn("period", period)
            .hint("rebalance", "period")
        )
        batch.append(reports_table, rebalanced_df, split_by="period")

        new_spans_df = slotted_df.groupBy("block", "slot").agg(
            F.min("date").alias("first_at"), F.max("date").alias("last_at")
        )
        existing_df = lookup_current_rows(
            episodes_table, batch.rows.select("block"), _EPISODE_SCHEMA
        )
        episode_slots_df = _merge_episode_spans(
            existing_df.unionByName(new_spans_df, allowMissingColumns=True), gap_micros
        ).withColumn("slot", explode(sequence(to_slot("first_at"), to_slot("last_at"))))
        affected_df, periods = materialize_with_aggregate(
            episode_slots_df, "episodes", collect_set(period)
        )
        snapshot = reports_table.current()
        reports_df = snapshot.read(
            part for part in snapshot.parts if split_of(part) in periods
        )
        recounted_df = (
            salted_join(reports_df, affected_df, ["block", "slot"])
            .groupBy("block", "first_at", "last_at")
            .agg(count_distinct("case_number").alias("n_cases"))
        )
        new_starts_df = affected_df.select(
            "block", "slot", col("first_at").alias("new_start")
        )
        tombstones_df = (
            existing_df.withColumn("slot", to_slot("first_at"))
            .join(new_starts_df, ["block", "slot"])
            .filter(col("new_start") < col("first_at"))
            .select("block", "first_at", "last_at", lit(0).alias("n_cases"))
        )
        batch.replace_keys(
            episodes_table,
            recounted_df.unionByName(tombstones_df),
            ["block", "first_at"],
        )

    return home.for_each_batch(
        changes.select("block", "date", "case_number").dropna(), process_batch
    )


def _merge_episode_spans(spans_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each block's spans at most `gap_micros` apart, returning episodes with a new span."""
    block_window = Window.partitionBy("block").orderBy("first_at", "last_at")
    max_prior_end = F.max("last_at").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_episode_start = (
        epoch_micros(col("first_at")) - epoch_micros(max_prior_end) > gap_micros
    )
    return (
        spans_df.withColumn("starts_anew", is_episode_start)
        .withColumn("episode", count_if("starts_anew").over(block_window))
        .groupBy("block", "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            bool_or(isnull("n_cases")).alias("has_grown"),
        )
        .filter("has_grown")
        .drop("episode", "has_grown")
    )


def read_multi_case_episodes(home: StreamWorkspace) -> DataFrame:
    """Read episodes with two or more cases. Smaller ones stay stored because they may grow."""
    return home.read(EPISODES).filter(col("n_cases") >= 2)


def stream_district_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day case counts per district from the change stream."""
    home = StreamWorkspace(spark, new_folder_path(spark, "district-windows"))
    hot_keys = HotKeys(read_changes(spark, data_dir), ["case_number"])
    keep_district_windows(
        stream_changes(spark, data_dir), home, hot=hot_keys
    ).awaitTermination()
    return home.read(WINDOWS)


def stream_block_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the change stream by block and return the episodes with multiple cases."""
    home = StreamWorkspace(spark, new_folder_path(spark, "block-episodes"))
    sessionize_block_reports(stream_changes(spark, data_dir), home).awaitTermination()
    return read_multi_case_episodes(home)
