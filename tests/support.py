"""Test helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.operators.bounded import create_local_dataframe
from blotter.operators.skew import HOT_KEY_ROWS
from blotter.plans.models.staging import build_incidents
from blotter.schemas import RAW
from blotter.sources.dataset import TABLE_SCHEMAS, table_path
from blotter.sql import statement

at = datetime.fromisoformat

# Exercise the large-data code paths on small inputs: trigger skew handling, disable auto-broadcast.
LARGE_DATA_CONF = {HOT_KEY_ROWS: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_df_from_tuples(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return create_local_dataframe(spark, rows, schema)


def make_incidents_df(spark: SparkSession, raw_rows: Iterable[dict]) -> DataFrame:
    return build_incidents(make_df(spark, raw_rows, RAW))


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset with the given rows and return its path. Omitted tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def make_responses(*bodies: str | list | None) -> list[dict]:
    """Build an HTTP 200 response per page of one pull. Only list bodies are JSON-encoded."""
    return [
        {
            "reply_id": page_no,
            "pull_id": 0,
            "page_no": page_no,
            "fetched_at": at("2025-07-01"),
            "http_status": 200,
            "body": json.dumps(body) if isinstance(body, list) else body,
        }
        for page_no, body in enumerate(bodies)
    ]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def filter_not_null(rows: Iterable[dict], *columns: str) -> list[dict]:
    """Return the rows where all of the given columns are non-null."""
    return [row for row in rows if all(row[column] is not None for column in columns)]


def get_query_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` output without writing to the shared stdout."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def _collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the status data for each of its stages, in order."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    stage_ids = filter(
        tracker.getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))


def count_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run an action and return the number of rows written by each shuffle."""
    rows_written = (
        stage.shuffleWriteRecords() for stage in _collect_stages(spark, action)
    )
    return [n_rows for n_rows in rows_written if n_rows]


def _normalize_value(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else float(f"{value:.12g}")
    return value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert a DataFrame or iterable of rows to a Counter of tuples for unordered comparison."""
    rows = records(rows) if isinstance(rows, DataFrame) else rows
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(tuple(map(_normalize_value, row)) for row in values)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected: {extra[:3]}\nmissing: {missing[:3]}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_records(data_dir: str, query_name: str) -> list[dict]:
    """Run the library's named SQL statement in DuckDB and return the rows as dicts."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(statement(query_name))
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query_name: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement(query_name))
        assert (
            actual_df.columns == expected.columns
        ), f"{actual_df.columns} != {expected.columns}"
        assert_same_rows(actual_df, expected.fetchall())
