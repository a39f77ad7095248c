"""Command-line interface. Each command is a Spark application that any scheduler can launch."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from blotter import plans, schemas, streaming
from blotter.plans.models import publishing
from blotter.plans.models.warehouse import Warehouse
from blotter.plans.quality.dictionary import describe
from blotter.plans.quality.suite import ChecksFailed, require_no_errors
from blotter.plans.refresh import check_published, load_feed, refresh
from blotter.session import get_session
from blotter.sources.live import Feed
from blotter.sources.pages import read_page_files
from blotter.storage.files import read_parquet

log = logging.getLogger(__name__)

# Read the feed token from the environment to keep it out of process listings.
TOKEN_ENV_VAR = "BLOTTER_FEED_TOKEN"

# Exit code when the run completed but a data quality check reported an error. Other failures use 1.
EXIT_CHECKS_FAILED = 3

_MAX_DISPLAY_ROWS = 200

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Discover batch and streaming jobs with the signature `(spark, data_dir)`, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(job).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if has_job_signature and not name.startswith(("_", "read_")):
                    jobs_by_name[name] = job
    return dict(sorted(jobs_by_name.items()))


def _load(options: argparse.Namespace) -> None:
    """Update the raw table from the feed."""
    warehouse = _warehouse(options)
    print(
        load_feed(
            warehouse,
            _open_feed(options),
            full=options.full,
            keep_unlisted=options.unlisted,
        )
    )
    publishing.publish_staging(warehouse)


def _build(options: argparse.Namespace) -> None:
    """Rebuild and publish the staging view, the fact table and the marts."""
    warehouse = _warehouse(options)
    publishing.publish_models(warehouse)
    _show(publishing.compute_model_totals(warehouse).orderBy("model_name"))


def _check(options: argparse.Namespace) -> None:
    """Run data quality checks on the raw table and the models."""
    _show_checks(require_no_errors(check_published(_get_registered_warehouse(options))))


def _refresh(options: argparse.Namespace) -> None:
    """Load, build and check. A retry resumes at the step that failed."""
    warehouse = _warehouse(options)
    feed = _open_feed(options)
    _show_checks(
        refresh(warehouse, feed, options.run_id, keep_unlisted=options.unlisted)
    )


def _describe(options: argparse.Namespace) -> None:
    """Show the data dictionary of the raw table and the models."""
    _show(
        describe(_get_registered_warehouse(options).published()).orderBy(
            "table_name", "column_no"
        )
    )


def _unused(options: argparse.Namespace) -> None:
    """List the directories and files referenced only by older table snapshots."""
    for table in _warehouse(options).tables():
        for path in table.unused_paths(options.keep):
            print(path)


def _jobs(_options: argparse.Namespace) -> None:
    """List the jobs that run on a dataset directory."""
    for name, job in jobs().items():
        print(f"{name:<25}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job on a dataset directory."""
    result_df = jobs()[options.job](get_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _show(result_df)


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), options.warehouse, options.prefix)


def _get_registered_warehouse(options: argparse.Namespace) -> Warehouse:
    """Return the warehouse after registering its tables and views, as the catalog may be empty."""
    warehouse = _warehouse(options)
    publishing.publish_staging(warehouse)
    publishing.register_tables(warehouse)
    return warehouse


def _open_feed(options: argparse.Namespace) -> Feed | DataFrame:
    if options.url:
        return Feed(
            options.url, os.environ.get(TOKEN_ENV_VAR), max_readers=options.max_readers
        )
    if options.replies:
        return read_parquet(get_session(), schemas.REPLIES, options.replies)
    return read_page_files(get_session(), options.page_files)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_checks(report_df: DataFrame) -> None:
    _show(report_df.orderBy("status", "table_name", "column_name", "rule"))


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    warehouse_parser.add_argument(
        "--prefix", default="", help="put before the layers' database names"
    )

    feed_parser = argparse.ArgumentParser(add_help=False)
    source_group = feed_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help=f"the live feed; its token is read from {TOKEN_ENV_VAR}"
    )
    source_group.add_argument("--replies", help="a Parquet table of landed replies")
    source_group.add_argument(
        "--page-files", help="a folder with one JSON array in each file"
    )
    feed_parser.add_argument(
        "--max-readers", type=int, default=Feed.max_readers, help="parallel requests"
    )
    feed_parser.add_argument(
        "--unlisted", action="store_true", help="also store undeclared fields"
    )

    parser = argparse.ArgumentParser(prog="blotter", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    load_parser = add_command("load", _load, warehouse_parser, feed_parser)
    load_parser.add_argument(
        "--full", action="store_true", help="replace the table despite its cursor"
    )
    add_command("build", _build, warehouse_parser)
    add_command("check", _check, warehouse_parser)
    refresh_parser = add_command("refresh", _refresh, warehouse_parser, feed_parser)
    refresh_parser.add_argument(
        "--run-id", help="by default that of an unfinished run, or else a new one"
    )
    add_command("describe", _describe, warehouse_parser)
    unused_parser = add_command("unused", _unused, warehouse_parser)
    unused_parser.add_argument(
        "--keep", type=int, default=2, help="the number of states to keep"
    )
    add_command("jobs", _jobs)
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=jobs(), metavar="job", help="see the jobs command"
    )
    run_parser.add_argument("--data", required=True, help="the dataset folder")
    run_parser.add_argument(
        "--output", help="a new folder for the whole result; else its start is shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("blotter").setLevel(logging.INFO)
    try:
        options.action(options)
    except ChecksFailed as exc:
        _show_checks(exc.report)
        log.error("%s", exc)
        return EXIT_CHECKS_FAILED
    return 0
