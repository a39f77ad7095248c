"""Register published tables and views in the session catalog for SQL access."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import SparkSession

from blotter.functions.text import quoted, sql_string
from blotter.storage import files
from blotter.storage.table import SPLIT, Snapshot

# Progress key that marks schema evolution: the table has new columns that older files lack.
WIDENED = "widened"

# Maps each column of a table or view to its comment, in column order.
Comments = Mapping[str, str]


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    location = sql_string(files.qualify_path(spark, folder))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {location}")


def get_database_location(spark: SparkSession, name: str) -> str | None:
    """Return the database location, or None if the database does not exist."""
    if not spark.catalog.databaseExists(quoted(name)):
        return None
    return files.uri_to_path(spark.catalog.getDatabase(quoted(name)).locationUri)


def set_database_location(spark: SparkSession, name: str, folder: str) -> None:
    location = sql_string(files.qualify_path(spark, folder))
    spark.sql(f"ALTER DATABASE {quoted(name)} SET LOCATION {location}")


def name_view(
    spark: SparkSession, view: str, query: str, comment: str, columns: Comments
) -> None:
    column_ddl = ", ".join(
        f"{quoted(name)} COMMENT {sql_string(columns[name])}" for name in columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} ({column_ddl}) COMMENT {sql_string(comment)} AS {query}"
    )


def register_table(
    snapshot: Snapshot, table: str, comment: str, columns: Comments | None = None
) -> None:
    """Create or update an external table to point at a single-part snapshot.

    Readers switch to the new files atomically, and no data is deleted.
    """
    spark = snapshot.spark
    (folder,) = snapshot.parts
    if not spark.catalog.tableExists(table):
        column_ddl = ", ".join(
            f"{quoted(name)} {data_type} COMMENT {sql_string((columns or {}).get(name, ''))}"
            for name, data_type in snapshot.read().dtypes
        )
        spark.sql(
            f"CREATE TABLE {table} ({column_ddl}) USING parquet "
            f"LOCATION {sql_string(folder)} COMMENT {sql_string(comment)}"
        )
    elif spark.table(table).dtypes == snapshot.read().dtypes:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_string(folder)}")
    else:
        raise ValueError(
            f"{table} exists with other columns; drop it or choose another prefix"
        )


def build_snapshot_query(snapshot: Snapshot) -> str:
    """Build a SELECT for exactly this snapshot's rows, even if older ones share its folders."""
    names_by_folder = defaultdict(list)
    for folder, name in map(files.split, snapshot.parts):
        names_by_folder[folder].append(name)

    def build_path_query(path: str) -> str:
        pattern, available_columns = files.literal_pattern(path), snapshot.schema.names
        if snapshot.progress.get(WIDENED):
            available_columns = snapshot.spark.read.parquet(pattern).columns
        sources = {name.upper(): quoted(name) for name in available_columns}
        return f"{_build_select(snapshot, sources)} FROM {quoted('parquet', pattern)}"

    def build_folder_query(folder: str, names: list[str]) -> str:
        if len(names) == 1:
            return build_path_query(folder + names[0])
        name_literals = ", ".join(map(sql_string, names))
        return (
            f"{build_path_query(folder)} WHERE _metadata.file_name IN ({name_literals})"
        )

    return " UNION ALL ".join(
        build_folder_query(folder, names) for folder, names in names_by_folder.items()
    )


def build_partitioned_query(snapshot: Snapshot, partition_column: str) -> str:
    """Build a SELECT for a snapshot produced by a single write partitioned by `partition_column`.

    The column is read from the folder names, so filters on it benefit from partition pruning.
    """
    if not snapshot.parts:
        return f"{_build_select(snapshot, {})} WHERE false"
    (folder,) = {part.rsplit("/", 2)[0] for part in snapshot.parts}
    sources = {name.upper(): quoted(name) for name in snapshot.schema.names}
    sources[partition_column.upper()] = SPLIT
    return f"{_build_select(snapshot, sources)} FROM {quoted('parquet', files.literal_pattern(folder))}"


def _build_select(snapshot: Snapshot, sources: Mapping[str, str]) -> str:
    """Select each snapshot column from `sources` by uppercase name, using NULL if it is missing."""
    columns = (
        f"CAST({sources.get(field.name.upper(), 'NULL')} AS {field.dataType.simpleString()}) "
        f"AS {quoted(field.name)}"
        for field in snapshot.schema
    )
    return f"SELECT {', '.join(columns)}"
