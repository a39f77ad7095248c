"""One-off repairs of the raw table: backfill from the archive and deduplication by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from blotter.operators.checks import repeated_keys
from blotter.operators.normalize import lower_case_names
from blotter.operators.ranking import max_row_per_key
from blotter.operators.skew import salted_join, semi_join_on_keys
from blotter.plans.loading.formats import convert_from_archive
from blotter.plans.loading.raw_table import copy_raw_table, read_stored_records
from blotter.session import run_concurrently
from blotter.sources.dataset import read_raw, read_table
from blotter.storage.scratch import new_folder_path, materialize
from blotter.storage.table import Table


def backfill(table: Table, archive: DataFrame) -> DataFrame:
    """Append the archived cases that the table lacks, and return the appended rows.

    Rows without a case number stay out, since a second run could not tell that they are there.
    """
    before = table.current()
    archived_cases = convert_from_archive(archive).filter(
        col("case_number").isNotNull()
    )
    matched = semi_join_on_keys(
        lower_case_names(before.read()), archived_cases, ["case_number"]
    )
    existing_cases = materialize(
        matched.select("case_number").distinct(), "known-cases"
    )
    after = table.append(
        salted_join(archived_cases, existing_cases, ["case_number"], "left_anti")
    )
    return lower_case_names(after.read(set(after.parts) - set(before.parts)))


def deduplicate_by_id(
    raw: DataFrame, repaired_table: Table, quarantine_table: Table
) -> None:
    """Write the latest row per id, with a `rows_removed` count, and quarantine all other rows.

    Duplicates are detected from the id column alone, so only their rows are sorted and compared in
    full. Identical rows are quarantined once, with their count in `copies`.
    """
    has_id = col("id").isNotNull()
    duplicate_ids = materialize(repeated_keys(raw, "id"), "repeated-ids")
    joined = salted_join(raw, duplicate_ids, ["id"], "left")
    has_unique_id = has_id & col("count").isNull()
    valid = joined.filter(has_unique_id).select(
        *raw.columns, lit(0).cast("long").alias("rows_removed")
    )
    invalid = materialize(
        joined.filter(~has_unique_id).select(*raw.columns), "faulty-rows"
    )

    rows_removed = (count("*") - 1).alias("rows_removed")
    latest = max_row_per_key(
        invalid.filter(has_id), ["id"], ["updated_on"], rows_removed
    )
    # Avoid `exceptAll`, which would write all copies of a row in a single task.
    quarantined = (
        invalid.withColumn("copies", lit(1))
        .unionByName(latest.drop("rows_removed").withColumn("copies", lit(-1)))
        .groupBy(*raw.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
        .withColumn("reason", when(has_id, "repeated_id").otherwise("null_id"))
    )
    run_concurrently(
        raw.sparkSession,
        lambda: repaired_table.replace(valid.unionByName(latest)),
        lambda: quarantine_table.replace(quarantined),
    )


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the raw table from the archive, and return it with each row's origin."""
    table = copy_raw_table(spark, data_dir)
    original = read_stored_records(table).withColumn("origin", lit("raw"))
    appended = backfill(table, read_table(spark, data_dir, "incident_archive"))
    return original.unionByName(appended.withColumn("origin", lit("archive")))


def dedupe_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table deduplicated by id, so that it passes its id checks."""
    repaired_table = Table(spark, new_folder_path(spark, "raw-repaired"))
    deduplicate_by_id(
        read_raw(spark, data_dir),
        repaired_table,
        Table(spark, new_folder_path(spark, "removed")),
    )
    return repaired_table.read()
