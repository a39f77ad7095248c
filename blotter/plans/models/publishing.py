"""Build all nine models and publish them to the catalog."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from blotter.operators.measuring import sums_by_table
from blotter.plans.models import marts
from blotter.plans.models.counting import count_by_grains
from blotter.plans.models.fact import fact
from blotter.plans.models.meanings import get_column_descriptions
from blotter.plans.models.staging import build_staging
from blotter.plans.models.warehouse import (
    DESCRIPTIONS,
    FACT,
    RAW,
    STAGING,
    Warehouse,
    create_warehouse,
)
from blotter.session import run_concurrently
from blotter.storage import catalog
from blotter.storage.table import Progress

_AREA_TYPE_YEAR = ("community_area", "crime_type", "crime_year")
_AREA_DISTRICT_YEAR = ("community_area", "police_district", "crime_year")
_MONTH_YEAR = ("crime_month", "crime_year")

# Maps each mart to its builder function and the grain of its input counts.
MARTS = {
    "mart_by_type": (marts.by_type, _AREA_TYPE_YEAR),
    "mart_by_district_area": (marts.by_district_area, _AREA_DISTRICT_YEAR),
    "mart_by_location_type": (marts.by_location_type, ("location_type",)),
    "mart_monthly_trend": (marts.monthly_trend, _MONTH_YEAR),
    "mart_top_districts": (marts.top_districts, _AREA_DISTRICT_YEAR),
    "mart_hotspots": (marts.hotspots, _AREA_TYPE_YEAR),
    "mart_year_over_year": (marts.year_over_year, _MONTH_YEAR),
}


def build_all_marts(staging_df: DataFrame) -> dict[str, DataFrame]:
    """Build all seven marts from a single scan of the incidents."""
    counts = count_by_grains(
        marts.with_month(staging_df), (grain for _, grain in MARTS.values())
    )
    return {name: build(counts[grain]) for name, (build, grain) in MARTS.items()}


def build_all_layers(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Return the raw table and all nine models, keyed by name, without publishing them."""
    staging_df = build_staging(raw_df)
    return {
        RAW: raw_df,
        STAGING: staging_df,
        FACT: fact(staging_df),
        **build_all_marts(staging_df),
    }


def publish_staging(warehouse: Warehouse) -> DataFrame:
    """Register the raw and staging views over the current raw snapshot and return staging."""
    warehouse.name_views(warehouse.table(RAW).current())
    return warehouse.spark.table(warehouse.catalog_name(STAGING))


def write_tables(
    warehouse: Warehouse, staging_df: DataFrame, progress: Progress | None = None
) -> None:
    """Fully overwrite the fact table (partitioned by year) and the seven marts."""

    def write_table(name: str, df: DataFrame, partition_by: str | None = None) -> None:
        warehouse.table(name).replace(df, progress, partition_by)

    def write_marts() -> None:
        write_tasks = (
            partial(write_table, name, df)
            for name, df in build_all_marts(staging_df).items()
        )
        run_concurrently(warehouse.spark, *write_tasks)

    run_concurrently(
        warehouse.spark,
        write_marts,
        partial(write_table, FACT, fact(staging_df), "crime_year"),
    )


def register_tables(warehouse: Warehouse) -> None:
    """Register the latest snapshots of the fact table and the marts in the catalog."""
    fact_snapshot = warehouse.table(FACT).current()
    # Use a view because a catalog table's partition locations cannot all be updated atomically.
    warehouse.name_view(
        FACT,
        catalog.build_partitioned_query(fact_snapshot, "crime_year"),
        fact_snapshot.schema.names,
    )
    for name in MARTS:
        mart_snapshot = warehouse.table(name).current()
        column_descriptions = get_column_descriptions(mart_snapshot.schema.names)
        catalog.register_table(
            mart_snapshot,
            warehouse.catalog_name(name),
            DESCRIPTIONS[name],
            column_descriptions,
        )


def publish_models(warehouse: Warehouse) -> None:
    """Rebuild every model. Tables are registered only after all eight have been written."""
    write_tables(warehouse, publish_staging(warehouse))
    register_tables(warehouse)


def compute_model_totals(warehouse: Warehouse) -> DataFrame:
    """Return row, incident and arrest totals per published model for reconciliation."""

    def get_measures(model_df: DataFrame) -> dict[str, Column]:
        is_mart = "total_crimes" in model_df.columns
        return {
            "row_count": lit(1),
            "total_crimes": col("total_crimes") if is_mart else lit(1),
            "total_arrests": col("total_arrests" if is_mart else "is_arrest"),
        }

    models = {name: df for name, df in warehouse.published().items() if name != RAW}
    is_staging = col("table_name") == STAGING
    return sums_by_table(models, get_measures).select(
        col("table_name").alias("model_name"),
        when(is_staging, "staging").otherwise("marts").alias("layer"),
        when(is_staging, "view").otherwise("table").alias("stored_as"),
        "row_count",
        "total_crimes",
        "total_arrests",
    )


def stage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging model as a view over the raw table and return it."""
    return publish_staging(create_warehouse(spark, data_dir))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all nine models and return the row count and totals of each."""
    warehouse = create_warehouse(spark, data_dir)
    publish_models(warehouse)
    return compute_model_totals(warehouse)
