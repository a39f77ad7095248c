"""Raw table loader: runs a full load if the table has no cursor, otherwise an incremental load."""

import logging
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    date_from_unix_date,
    inline_outer,
    lit,
    unix_date,
    zeroifnull,
)

from blotter.operators.bounded import create_local_dataframe
from blotter.operators.normalize import lower_case_names, sanitize_column_names
from blotter.operators.upsert import MergeRule
from blotter.plans.loading.cursor import FULL, INCREMENTAL, changes_since, read_cursor
from blotter.plans.loading.formats import cast_to_stored_format, expand_unlisted_fields
from blotter.plans.loading.merging import CHANGE_ID_MERGE_RULE, merge
from blotter.plans.loading.raw_table import copy_raw_table, read_stored_records
from blotter.schemas import ARCHIVE, RECORD_FIELDS
from blotter.session import small_arrow_batches
from blotter.sources import live
from blotter.sources.dataset import read_table, table_path, cast_records
from blotter.sources.pages import (
    UNLISTED,
    decode_incidents,
    decode_with_unlisted,
    explode_typed_records,
    get_rejected_replies,
)
from blotter.storage.scratch import new_folder_path, materialize, scratch_scope
from blotter.storage.table import Progress, Snapshot, Table, split_of

log = logging.getLogger(__name__)

# Break ties on version and id by page order: the last record of the last reply wins.
PAGE_ORDER_MERGE_RULE = MergeRule(arrival=("reply_id", "record_no"))

# Returns the typed records changed since a cursor, or all records when the cursor is None.
Extract = Callable[[str | None], DataFrame]

LANDING_SUFFIX = "_pull"

_RUN_LOG_SCHEMA = (
    "batch_date int, load_mode string, cursor_text string, rows_processed bigint, "
    "rows_inserted bigint, rows_updated bigint, table_rows bigint, table_arrests bigint"
)


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load. `rows_processed` includes the records that the merge ignored."""

    load_mode: str
    cursor_text: str | None
    rows_processed: int
    rows_inserted: int
    rows_updated: int


def load(
    table: Table,
    extract: Extract,
    rule: MergeRule = MergeRule(),
    *,
    full: bool = False,
    keep_unlisted: bool = False,
    progress: Progress | None = None,
) -> LoadReport:
    """Update the raw table, inferring the load mode from its state unless `full` is set.

    By default, a full load runs only if the table is missing or has no record versions. An
    unreadable table fails the load, and a failed load in either mode leaves the table unchanged.

    A legacy-format table keeps its format. With `keep_unlisted`, missing columns are added to it.
    """
    base = table.snapshot()
    cursor = (
        None if full or base is None else read_cursor(lower_case_names(base.read()))
    )
    with scratch_scope():
        records = extract(cursor)
        if base:
            records = cast_to_stored_format(base.read([]), records)
        if cursor is None:
            n_rows = _overwrite_table(table, base, records, rule, progress)
            report = LoadReport(FULL, None, n_rows, n_rows, 0)
        else:
            existing_columns = set(map(str.upper, base.schema.names))
            new_columns = [
                name
                for name in _get_field_names(records, rule)
                if name not in existing_columns
            ]
            counts = merge(
                table,
                records.filter(col(rule.version).isNotNull()),
                rule,
                new_columns=new_columns if keep_unlisted else (),
                progress=progress,
            )
            report = LoadReport(INCREMENTAL, cursor, **asdict(counts))
    log.info("loaded %s: %s", table.folder, report)
    return report


def _get_field_names(records: DataFrame, rule: MergeRule) -> list[str]:
    return [name.upper() for name in records.columns if name not in rule.arrival]


def _overwrite_table(
    table: Table,
    base: Snapshot | None,
    records: DataFrame,
    rule: MergeRule,
    progress: Progress | None,
) -> int:
    """Overwrite the table unless that would empty it, since an empty feed is probably an error."""
    sanitized = sanitize_column_names(records, rule.arrival, rule.arrival).drop(
        *rule.arrival
    )
    df = sanitized.toDF(*_get_field_names(records, rule))
    parts, n_rows = table.write_counted(df)
    if base is None or n_rows:
        table.commit(base, df.schema, parts, progress)
    return n_rows


def _prepare_page_records(decoded: DataFrame, cursor: str | None) -> DataFrame:
    """Extract typed records from stored pages, materializing them for a merge to cast only once."""
    records = changes_since(explode_typed_records(decoded, "reply_id"), cursor)
    if cursor is not None:
        records = materialize(records, "changed-records")
    return expand_unlisted_fields(records) if UNLISTED in records.columns else records


def load_pages(
    table: Table,
    replies: DataFrame,
    rejects_table: Table,
    *,
    full: bool = False,
    keep_unlisted: bool = False,
    progress: Progress | None = None,
) -> LoadReport:
    """Run `load` on landed replies, parsing each reply once.

    Replies that are not valid pages are appended to `rejects_table` before the table changes, so
    a crash cannot lose them. The append is idempotent across retries with the same `progress`.
    """

    def extract(cursor: str | None) -> DataFrame:
        decode = decode_with_unlisted if keep_unlisted else decode_incidents
        with small_arrow_batches(replies.sparkSession):
            decoded = materialize(decode(replies), "pages")
        if not progress or any(
            rejects_table.progress(name) != progress[name] for name in progress
        ):
            # Cast to string so one table can hold both numeric reply ids and page file names.
            with_string_ids = decoded.withColumn(
                "reply_id", col("reply_id").cast("string")
            )
            rejects_table.append(get_rejected_replies(with_string_ids), progress)
        return _prepare_page_records(decoded, cursor)

    options = {"full": full, "keep_unlisted": keep_unlisted, "progress": progress}
    return load(table, extract, PAGE_ORDER_MERGE_RULE, **options)


def load_live(
    table: Table,
    feed: live.Feed,
    *,
    full: bool = False,
    keep_unlisted: bool = False,
    progress: Progress | None = None,
) -> LoadReport:
    """Run `load` against the live feed, sending the cursor to fetch only changed records.

    Records are held in a sibling landing table until loaded, so a retry can resume from there.
    """
    landing_table = Table(table.spark, table.folder + LANDING_SUFFIX)

    def extract(cursor: str | None) -> DataFrame:
        decode = decode_with_unlisted if keep_unlisted else decode_incidents
        records = changes_since(live.pull(feed, cursor, landing_table, decode), cursor)
        return expand_unlisted_fields(records) if keep_unlisted else records

    options = {"full": full, "keep_unlisted": keep_unlisted, "progress": progress}
    report = load(table, extract, PAGE_ORDER_MERGE_RULE, **options)
    live.clear_pull(landing_table)
    return report


def _load_dataset_pages(table: Table, data_dir: str, **options: bool) -> DataFrame:
    spark = table.spark
    rejects_table = Table(spark, new_folder_path(spark, "rejected-replies"))
    load_pages(
        table, read_table(spark, data_dir, "feed_pages"), rejects_table, **options
    )
    return read_stored_records(table)


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every record of the landed pages into a typed raw table and return it."""
    return _load_dataset_pages(
        Table(spark, new_folder_path(spark, "raw")), data_dir, full=True
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the landed pages into a copy of the raw table and return it."""
    return _load_dataset_pages(copy_raw_table(spark, data_dir), data_dir)


def load_epoch_nanos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed pages into a copy of the legacy-format archive and return it."""
    table = Table(spark, new_folder_path(spark, "archive"))
    table.start_from(table_path(data_dir, "incident_archive"), ARCHIVE)
    return _load_dataset_pages(table, data_dir)


def load_unlisted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all page fields into a copy of the raw table and return the new columns, unpivoted."""
    table = copy_raw_table(spark, data_dir)
    _load_dataset_pages(table, data_dir, keep_unlisted=True)
    stored = table.read()
    sanitized = sanitize_column_names(stored, [], [])
    n_declared = len(RECORD_FIELDS)
    added_fields = arrays_zip(
        lit(stored.columns[n_declared:]).cast("array<string>").alias("column_name"),
        array(*sanitized.columns[n_declared:])
        .cast("array<string>")
        .alias("column_value"),
    )
    non_null_fields = F.filter(
        added_fields, lambda entry: entry.column_value.isNotNull()
    )
    return sanitized.select(
        "id", "case_number", "updated_on", inline_outer(non_null_fields)
    )


def load_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each daily batch in order into a new table and return the run log."""
    table, batches_table = (
        Table(spark, new_folder_path(spark, name)) for name in ("raw", "deliveries")
    )
    changes = cast_records(read_table(spark, data_dir, "feed_changes"))
    daily_batches = batches_table.replace(changes, split_by=unix_date("batch_date"))
    runs, n_rows, n_arrests = [], 0, 0
    for part in sorted(daily_batches.parts, key=split_of):
        before = table.snapshot()
        batch = daily_batches.read([part]).drop("batch_date")
        report = load(table, partial(changes_since, batch), CHANGE_ID_MERGE_RULE)
        n_rows = report.rows_inserted + (
            n_rows if report.load_mode == INCREMENTAL else 0
        )
        n_arrests += _count_net_new_arrests(before, table.current())
        runs.append((split_of(part), *astuple(report), n_rows, n_arrests))
    run_log = create_local_dataframe(spark, runs, _RUN_LOG_SCHEMA)
    return run_log.withColumn("batch_date", date_from_unix_date("batch_date"))


def _count_net_new_arrests(before: Snapshot | None, after: Snapshot) -> int:
    """Return the net change in arrests between snapshots, reading only added or removed files."""
    old_files = set(before.files if before else ())
    new_files = set(after.files)
    added, removed = (
        after.read(paths).filter("arrest").select(lit(sign).alias("sign"))
        for paths, sign in ((new_files - old_files, 1), (old_files - new_files, -1))
    )
    return added.union(removed).agg(zeroifnull(F.sum("sign"))).collect()[0][0]
