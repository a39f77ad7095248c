"""Repeat victimization: recency and frequency of prior incidents on each incident's block.

Spark recomputes a sliding window frame for every row, which is quadratic on a high-volume block.
Both implementations here use running totals, so the cost per incident does not grow with volume.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from blotter.functions.times import MICROS_PER_DAY, epoch_micros, from_epoch_micros
from blotter.operators.skew import HotKeys, salted_join
from blotter.operators.timeline import Timeline
from blotter.plans.models.staging import read_incidents


def compute_block_intervals(incidents: DataFrame, days: int = 30) -> DataFrame:
    """For each incident, return its block's previous incident time and count in the prior `days`."""
    events = incidents.dropna(subset=["incident_occured_block", "occurred_at"]).select(
        "crime_id",
        col("incident_occured_block").alias("block"),
        epoch_micros(col("occurred_at")).alias("moment"),
    )
    span = days * MICROS_PER_DAY
    hot_keys = HotKeys(events, ["block"])
    return hot_keys.route(
        partial(_rolling_counts_unskewed, span), partial(_rolling_counts_skewed, span)
    ).select(
        "crime_id",
        "block",
        from_epoch_micros(col("moment")).alias("occurred_at"),
        from_epoch_micros(col("previous")).alias("previous_at"),
        col("n_prior").alias(f"prior_{days}_days"),
    )


def _rolling_counts_unskewed(span: int, hits: DataFrame) -> DataFrame:
    """Count all prior incidents minus those older than `span`, scanning each block in one task."""

    def aggregate_older_than(micros: int, aggregate: Column) -> Column:
        block_window = Window.partitionBy("block").orderBy("moment")
        return aggregate.over(
            block_window.rangeBetween(Window.unboundedPreceding, -micros - 1)
        )

    n_prior = aggregate_older_than(0, count("*")) - aggregate_older_than(
        span, count("*")
    )
    return hits.withColumns(
        {"previous": aggregate_older_than(0, F.max("moment")), "n_prior": n_prior}
    )


def _rolling_counts_skewed(span: int, hits: DataFrame) -> DataFrame:
    """Count prior incidents with a distributed prefix sum: +1 at each incident, -1 `span` later."""
    event_time = col("moment")
    entry_delta = struct(event_time, lit(1).alias("step"))
    expiry_delta = struct((event_time + span).alias("moment"), lit(-1).alias("step"))
    deltas = (
        hits.select("block", inline(array(entry_delta, expiry_delta)))
        .groupBy("block", "moment")
        .agg(
            F.sum("step").alias("step"),
            when(F.max("step") > 0, event_time).alias("hit"),
        )
    )
    timeline = Timeline(
        ["block"],
        event_time,
        sum_before={"n_prior": "step"},
        last_before={"previous": "hit"},
    )
    history = (
        timeline.scan_in_slices(deltas)
        .filter(col("hit").isNotNull())
        .drop("step", "hit")
    )
    return salted_join(hits, history, ["block", "moment"], "left")


def repeat_block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, report its block's previous incident time and prior 30-day count."""
    return compute_block_intervals(read_incidents(spark, data_dir))
