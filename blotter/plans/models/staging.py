"""Staging model: raw records with a non-null id, with columns renamed and cast.

Columns are defined as SQL expressions so the DataFrame and the catalog view share one definition.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.dataset import read_raw, read_table

_HAS_ID = "id IS NOT NULL"
_NANOS_PER_DAY = 86_400 * 10**9

# A non-integer year fails the job regardless of ANSI mode, unless the row is dropped for a null id.
YEAR_SQL = f"""coalesce(
    try_cast(year AS INT),
    CASE WHEN {_HAS_ID} AND year IS NOT NULL
         THEN raise_error(concat('the year is not an integer: "', year, '"')) END)"""


def _to_date_sql(column: str, data_type: str) -> str:
    if data_type != "bigint":
        return f"CAST({column} AS DATE)"
    epoch_days = (
        f"{column} DIV {_NANOS_PER_DAY} - IF({column} % {_NANOS_PER_DAY} < 0, 1, 0)"
    )
    return f"date_from_unix_date(CAST({epoch_days} AS INT))"


def _to_boolean_sql(column: str, data_type: str) -> str:
    is_true = column if data_type == "boolean" else rf"{column} RLIKE r'(?i)\Atrue\z'"
    return f"coalesce({is_true}, false)"


def staging_columns(raw_df: DataFrame) -> list[str]:
    """Return the staging select expressions, handling epoch nanoseconds and string booleans."""
    column_types = {name.lower(): data_type for name, data_type in raw_df.dtypes}
    return [
        "id AS crime_id",
        "case_number",
        f"{_to_date_sql('date', column_types['date'])} AS crime_date",
        "block AS incident_occured_block",
        "iucr",
        "primary_type AS crime_type",
        "description AS crime_description",
        "location_description AS location_type",
        f"{_to_boolean_sql('arrest', column_types['arrest'])} AS is_arrest",
        f"{_to_boolean_sql('domestic', column_types['domestic'])} AS is_domestic",
        "beat",
        "district AS police_district",
        "ward",
        "community_area",
        "fbi_code",
        f"{YEAR_SQL} AS crime_year",
        f"{_to_date_sql('updated_on', column_types['updated_on'])} AS updated_on",
        "CAST(latitude AS DOUBLE) AS latitude",
        "CAST(longitude AS DOUBLE) AS longitude",
        "current_timestamp() AS loaded_at",
    ]


def build_staging_query(raw_df: DataFrame, raw_table_name: str) -> str:
    """Return the staging SELECT statement over the catalog table or view `raw_table_name`."""
    return f"SELECT {', '.join(staging_columns(raw_df))} FROM {raw_table_name} WHERE {_HAS_ID}"


def build_staging(raw_df: DataFrame) -> DataFrame:
    """Build the staging model. Does not deduplicate rows or derive the year from the date."""
    return raw_df.filter(_HAS_ID).selectExpr(*staging_columns(raw_df))


def build_incidents(raw_df: DataFrame) -> DataFrame:
    """Build the input for analyses: the staging model plus the `occurred_at` timestamp."""
    return raw_df.filter(_HAS_ID).selectExpr(
        *staging_columns(raw_df), "date AS occurred_at"
    )


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_incidents(read_raw(spark, data_dir))


def stage_epoch_nanos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging model from the archive, which uses epoch nanoseconds and string booleans."""
    return build_staging(read_table(spark, data_dir, "incident_archive"))
