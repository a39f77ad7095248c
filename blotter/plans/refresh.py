"""The daily run: load the feed, rebuild the models, validate and document every layer."""

import hashlib
import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blotter.operators.checks import PROFILE_ROW_COUNT
from blotter.operators.measuring import sums_by_table
from blotter.plans.loading.loader import LoadReport, load_live, load_pages
from blotter.plans.models import publishing
from blotter.plans.models.warehouse import (
    FACT,
    RAW,
    TRIAL_PREFIX,
    Warehouse,
    create_warehouse,
)
from blotter.plans.quality.dictionary import build_data_dictionary
from blotter.plans.quality.suite import (
    PRIMARY_KEYS,
    ChecksFailed,
    require_no_errors,
    run_suite,
)
from blotter.sources.dataset import read_table
from blotter.sources.live import Feed
from blotter.storage.scratch import materialize, scratch_scope
from blotter.storage.table import Progress

log = logging.getLogger(__name__)

REJECTED_REPLIES = "rejected_replies"
CHECK_REPORT = "check_report"
DICTIONARY = "dictionary"
_RUN, _FEED = "refresh_run", "refresh_feed"


def load_feed(
    warehouse: Warehouse,
    feed: Feed | DataFrame,
    *,
    full: bool = False,
    keep_unlisted: bool = False,
    progress: Progress | None = None,
) -> LoadReport:
    """Load the warehouse's raw table from the live feed or a DataFrame of landed responses."""
    raw_table = warehouse.table(RAW)
    options = {"full": full, "keep_unlisted": keep_unlisted, "progress": progress}
    if isinstance(feed, Feed):
        return load_live(raw_table, feed, **options)
    return load_pages(raw_table, feed, warehouse.table(REJECTED_REPLIES), **options)


def check_published(
    warehouse: Warehouse, progress: Progress | None = None
) -> DataFrame:
    """Run the data quality suite on the published tables, then save and return the report.

    The report includes each table's row count. For tables with a primary key, the count is
    derived from the key checks to avoid a second scan.
    """

    def row_count_metric(df: DataFrame) -> dict[str, Column]:
        return {
            "table_rows": (
                col(PROFILE_ROW_COUNT) if PROFILE_ROW_COUNT in df.columns else lit(1)
            )
        }

    tables = warehouse.published()
    with scratch_scope():
        results = materialize(run_suite(tables, keep_tallied=True), "check-results")
        count_inputs = {name: df.select() for name, df in tables.items()}
        for name, key in PRIMARY_KEYS.items():
            is_key_check = (col("table_name") == name) & (col("column_name") == key)
            count_inputs[name] = results.filter(is_key_check)
        report = results.drop(PROFILE_ROW_COUNT).join(
            sums_by_table(count_inputs, row_count_metric), "table_name"
        )
        return warehouse.table(CHECK_REPORT).replace(report, progress).read()


def refresh(
    warehouse: Warehouse,
    feed: Feed | DataFrame,
    run_id: str | None = None,
    *,
    keep_unlisted: bool = False,
) -> DataFrame:
    """Load the feed, build the models and data dictionary, run checks and return the report.

    A failed step aborts the run. Each step commits `run_id` together with its tables, so a retry
    with the same ID resumes at the failed step and never merges the feed twice. Without an ID,
    an unfinished run on the same feed is resumed if there is one; otherwise a new run starts.

    Checks run after publishing and do not trigger a rollback. A check error raises `ChecksFailed`
    with the report attached; warnings do not raise.
    """
    source_id = _get_source_id(feed)
    run_id = run_id or _find_unfinished_run(warehouse, source_id) or uuid.uuid4().hex
    progress = {_RUN: run_id, _FEED: source_id}

    def is_committed(*table_names: str) -> bool:
        return all(
            warehouse.table(name).progress(_RUN) == run_id for name in table_names
        )

    if not is_committed(RAW):
        load_feed(warehouse, feed, keep_unlisted=keep_unlisted, progress=progress)
    staged = publishing.publish_staging(warehouse)
    if not is_committed(FACT, *publishing.MARTS):
        publishing.write_tables(warehouse, staged, progress)
    # Register on retries too, since a new session may start with an empty catalog.
    publishing.register_tables(warehouse)
    if not is_committed(DICTIONARY):
        warehouse.table(DICTIONARY).replace(
            build_data_dictionary(warehouse.published()).coalesce(1), progress
        )
    if not is_committed(CHECK_REPORT):
        check_published(warehouse, progress)
    return require_no_errors(warehouse.table(CHECK_REPORT).read())


def _get_source_id(feed: Feed | DataFrame) -> str:
    """Fingerprint a batch by its feed URL and UTC date, its input files, or else its query plan."""
    if isinstance(feed, Feed):
        parts = [feed.url, datetime.now(timezone.utc).date().isoformat()]
    else:
        parts = sorted(feed.inputFiles()) or [str(feed.semanticHash())]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()


def _find_unfinished_run(warehouse: Warehouse, source_id: str) -> str | None:
    """Return the latest run's ID if it committed data for `source_id` but no check report."""
    finished_run_id = warehouse.table(CHECK_REPORT).progress(_RUN)
    for table in map(warehouse.table, (REJECTED_REPLIES, RAW)):
        if (
            table.progress(_FEED) == source_id
            and (run_id := table.progress(_RUN)) != finished_run_id
        ):
            log.warning("resuming the unfinished run %s", run_id)
            return run_id
    return None


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the raw table from landed pages; return the report even if checks fail."""
    warehouse = create_warehouse(spark, data_dir, prefix=f"{TRIAL_PREFIX}daily_")
    responses = read_table(spark, data_dir, "feed_pages")
    try:
        return refresh(warehouse, responses)
    except ChecksFailed as exc:
        log.warning("%s", exc)
        return exc.report
