"""Data dictionary with the description, checks and completeness of every published column."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.operators.bounded import create_local_dataframe
from blotter.operators.measuring import count_non_nulls
from blotter.operators.normalize import lower_case_names
from blotter.plans.models.meanings import get_column_descriptions
from blotter.plans.models.publishing import build_all_layers
from blotter.plans.models.warehouse import get_layer
from blotter.plans.quality.suite import SUITE
from blotter.sources.dataset import read_raw

_ENTRY_SCHEMA = (
    "layer string, table_name string, column_no int, column_name string, data_type string, "
    "meaning string, checks string"
)


def build_data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its description and the suite checks that apply."""
    rules_by_column = defaultdict(list)
    for check in SUITE:
        rules_by_column[check.table, check.column].append(check.rule)

    entries = []
    for table, df in tables.items():
        df = lower_case_names(df)
        descriptions = get_column_descriptions(df.columns)
        for position, (column, data_type) in enumerate(df.dtypes, start=1):
            checks = ",".join(rules_by_column[table, column])
            entries.append(
                (
                    get_layer(table),
                    table,
                    position,
                    column,
                    data_type,
                    descriptions[column],
                    checks,
                )
            )
    return create_local_dataframe(df.sparkSession, entries, _ENTRY_SCHEMA)


def describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the output of `build_data_dictionary` with row and non-null counts per column."""
    dictionary_df = build_data_dictionary(tables)
    count_dfs = (
        count_non_nulls(lower_case_names(df)).withColumn("table_name", lit(table))
        for table, df in tables.items()
    )
    joined_df = dictionary_df.join(
        reduce(DataFrame.union, count_dfs), ["table_name", "column_name"]
    )
    return joined_df.select(*dictionary_df.columns, "n_rows", "n_filled")


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document every column of the raw table and of the models built from it."""
    return describe(build_all_layers(read_raw(spark, data_dir)))
