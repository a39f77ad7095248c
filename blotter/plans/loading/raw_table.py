"""The raw table: the current state of every record, without history."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.normalize import lower_case_names
from blotter.schemas import RAW
from blotter.sources.dataset import table_path
from blotter.storage.scratch import new_folder_path
from blotter.storage.table import Table


def read_stored_records(table: Table) -> DataFrame:
    """Read the table with its column names normalized to lower case."""
    return lower_case_names(table.read())


def copy_raw_table(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> Table:
    """Create a writable copy of a dataset's raw table."""
    table = Table(spark, folder or new_folder_path(spark, "raw"))
    table.start_from(table_path(data_dir, "incident_raw"), RAW)
    return table
