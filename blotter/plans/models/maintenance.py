"""Incrementally refresh stored models after a merge, avoiding a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from blotter.operators.bounded import create_local_dataframe
from blotter.operators.skew import HotKeys, salted_join
from blotter.operators.upsert import MergeResult, upsert
from blotter.plans.loading.merging import CHANGE_ID_MERGE_RULE
from blotter.plans.models.counting import arrest_rate, count_by
from blotter.plans.models.fact import fact
from blotter.plans.models.marts import by_type
from blotter.plans.models.staging import build_staging
from blotter.session import run_concurrently
from blotter.sources.dataset import read_changes, read_raw
from blotter.storage.scratch import new_folder_path, materialize
from blotter.storage.table import Table, split_of

_TYPE_MART_KEYS = ("crime_year", "crime_type")


def apply_type_mart_delta(
    mart: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Return the by-type mart adjusted for the `removed` and `added` staged incidents."""

    def build_delta(incidents: DataFrame, sign: int) -> DataFrame:
        return incidents.select(
            *_TYPE_MART_KEYS,
            lit(sign).alias("total_crimes"),
            when(col("is_arrest"), sign).otherwise(0).alias("total_arrests"),
        )

    deltas = build_delta(removed, -1).unionByName(build_delta(added, 1))
    totals = count_by(
        mart.select(*deltas.columns).unionByName(deltas), *_TYPE_MART_KEYS
    )
    return totals.filter(col("total_crimes") > 0).withColumn(
        "total_arrests_pct", arrest_rate()
    )


def update_type_mart(mart_table: Table, merged: MergeResult) -> None:
    """Update the stored by-type mart after a merge, counting only the changed rows."""
    mart_table.replace(
        apply_type_mart_delta(
            mart_table.read(),
            build_staging(merged.removed),
            build_staging(merged.added),
        )
    )


def write_fact_by_year(fact_table: Table, raw: DataFrame) -> None:
    """Overwrite the fact table, partitioned by year.

    The feed is ordered by case number, which correlates with time, so no shuffle is needed to keep
    the file count low.
    """
    fact_table.replace(fact(build_staging(raw)), split_by="crime_year")


def refresh_fact_years(fact_table: Table, merged: MergeResult) -> DataFrame:
    """Rewrite the year partitions affected by a merge; no other partition is read or written.

    Returns the affected years with `rows_removed` and `rows_added`.
    """
    is_added = col("is_added")
    removed = fact(build_staging(merged.removed)).withColumn("is_added", lit(False))
    added = fact(build_staging(merged.added)).withColumn("is_added", lit(True))
    changes = materialize(removed.unionByName(added), "moved-facts")
    change_counts = changes.groupBy("crime_year").agg(
        count_if(~is_added).alias("rows_removed"),
        count_if(is_added).alias("rows_added"),
    )
    count_rows = change_counts.collect()
    if affected_years := {row.crime_year for row in count_rows}:
        base = fact_table.current()
        existing = base.read(
            part for part in base.parts if split_of(part) in affected_years
        )
        deletes, inserts = (
            changes.filter(condition).drop("is_added")
            for condition in (~is_added, is_added)
        )
        rewritten_parts = fact_table.write(
            _subtract_rows(existing, deletes).union(inserts), split_by="crime_year"
        )
        untouched_parts = [
            part for part in base.parts if split_of(part) not in affected_years
        ]
        fact_table.commit(base, base.schema, untouched_parts + rewritten_parts)
    return create_local_dataframe(
        fact_table.spark, count_rows, change_counts.schema.toDDL()
    )


def _subtract_rows(facts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove `deletes`, limiting the full-row `exceptAll` comparison to the affected cases."""
    affected_cases = deletes.select("case_number").distinct()
    hot_keys = HotKeys(facts, ["case_number"])
    matched, unmatched = (
        salted_join(facts, affected_cases, hot_keys, how).select(*facts.columns)
        for how in ("left_semi", "left_anti")
    )
    return unmatched.union(matched.exceptAll(deletes))


def incremental_mart_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the by-type mart, merge the changes, and update the mart from the changed rows."""
    raw = read_raw(spark, data_dir)
    mart_table = Table(spark, new_folder_path(spark, "mart-by-type"))
    before, merged = run_concurrently(
        spark,
        lambda: mart_table.replace(by_type(build_staging(raw))).read(),
        lambda: upsert(raw, read_changes(spark, data_dir), CHANGE_ID_MERGE_RULE),
    )
    update_type_mart(mart_table, merged)

    after = mart_table.read()
    join_condition = [after[key].eqNullSafe(before[key]) for key in _TYPE_MART_KEYS]
    crimes_change = after["total_crimes"] - coalesce(before["total_crimes"], lit(0))
    return after.join(before, join_condition, "left").select(
        after["*"], crimes_change.alias("crimes_change")
    )


def fact_year_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write facts partitioned by year, merge the changes, and report which years were rewritten."""
    raw = read_raw(spark, data_dir)
    fact_table = Table(spark, new_folder_path(spark, "fact-by-year"))
    _, merged = run_concurrently(
        spark,
        lambda: write_fact_by_year(fact_table, raw),
        lambda: upsert(raw, read_changes(spark, data_dir), CHANGE_ID_MERGE_RULE),
    )
    change_counts = refresh_fact_years(fact_table, merged)

    fact_counts = count_by(fact_table.read(), "crime_year").withColumnRenamed(
        "total_crimes", "fact_rows"
    )
    measures = ("rows_removed", "rows_added", "fact_rows", "total_arrests")
    sum_exprs = {name: coalesce(F.sum(name), lit(0)).alias(name) for name in measures}
    return (
        change_counts.unionByName(fact_counts, allowMissingColumns=True)
        .groupBy("crime_year")
        .agg(
            sum_exprs["rows_removed"],
            sum_exprs["rows_added"],
            (count("rows_added") > 0).alias("is_rewritten"),
            sum_exprs["fact_rows"],
            sum_exprs["total_arrests"],
        )
    )
