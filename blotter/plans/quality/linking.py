"""Record linkage on shared ids and case numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from blotter.operators.components import connected_components
from blotter.operators.skew import salted_join
from blotter.session import run_concurrently
from blotter.sources.dataset import read_raw, read_table
from blotter.storage.scratch import materialize


def find_linked_id_groups(records_df: DataFrame) -> DataFrame:
    """Assign each `id` to a connected component of ids linked by shared `case_number` values.

    Each id is linked only to the minimum id (the anchor) of each of its cases, so the edge count
    is linear in the case size. Most ids share no case and are excluded from the graph.
    """
    pairs_df = records_df.filter(col("id").isNotNull()).select("id", "case_number")
    shared_cases_df = (
        pairs_df.filter(col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(F.min("id").alias("anchor"), F.max("id").alias("last_id"))
        .filter(col("anchor") != col("last_id"))
    )
    shared_cases_df = materialize(shared_cases_df.drop("last_id"), "shared-cases")
    anchored_df = salted_join(pairs_df, shared_cases_df, ["case_number"], "left")

    # Count each case only at its anchor to avoid double counting within a group.
    anchor_case = when(coalesce("anchor", "id") == col("id"), col("case_number"))
    case_counts_df = anchored_df.groupBy("id").agg(
        count_distinct(anchor_case).alias("n_cases")
    )
    ids_df, components_df = run_concurrently(
        records_df.sparkSession,
        lambda: materialize(case_counts_df, "ids"),
        lambda: connected_components(anchored_df.select("id", "anchor")).toDF(
            "id", "component"
        ),
    )
    singletons_df = ids_df.join(components_df, "id", "left_anti").select(
        "id", col("id").alias("group_id"), lit(1).cast("long").alias("n_ids"), "n_cases"
    )
    groups_df = (
        ids_df.join(components_df, "id")
        .groupBy("component")
        .agg(
            F.min("id").alias("group_id"),
            count("*").alias("n_ids"),
            F.sum("n_cases").alias("n_cases"),
        )
    )
    return singletons_df.unionByName(
        salted_join(components_df, groups_df, ["component"]).drop("component")
    )


def record_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the raw and feed records that a merge on id or case number alone would conflate."""
    raw_df = read_raw(spark, data_dir).select("id", "case_number")
    changes_df = read_table(spark, data_dir, "feed_changes").select("id", "case_number")
    return find_linked_id_groups(raw_df.unionByName(changes_df))
