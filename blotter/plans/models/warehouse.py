"""Manage the warehouse: a directory of tables and the catalog entries that expose them to SQL."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.text import quoted
from blotter.plans.loading.raw_table import copy_raw_table
from blotter.plans.models.meanings import get_column_descriptions
from blotter.plans.models.staging import build_staging, build_staging_query
from blotter.storage import catalog, files
from blotter.storage.scratch import new_folder_path
from blotter.storage.table import Snapshot, Table

RAW = "incident_raw"
STAGING = "stage_incidents"
FACT = "fact_incidents"

# Dataset jobs publish under this prefix. Each run replaces the previous run's catalog entries.
TRIAL_PREFIX = "trial_"

# Maps every published table and view to its catalog comment.
DESCRIPTIONS = {
    RAW: "The current state of every incident record, as loaded from the feed",
    STAGING: "Incident records that have an id, renamed and typed",
    FACT: "One row per incident with its time, place and offense",
    "mart_by_type": "Incidents, arrests and arrest rate by year and offense type",
    "mart_by_district_area": "Incidents, arrests and domestic cases by district and area",
    "mart_by_location_type": "Incidents, arrests and domestic cases by kind of place",
    "mart_monthly_trend": "Incidents and arrests by year and month",
    "mart_top_districts": "The ten districts with the most incidents in each year",
    "mart_hotspots": "The twenty pairs of area and offense type with the most incidents each year",
    "mart_year_over_year": "Yearly totals with the change from the previous year",
}


def get_layer(name: str) -> str:
    return {RAW: "raw", STAGING: "staging"}.get(name, "marts")


@dataclass(frozen=True)
class Warehouse:
    """A warehouse with one database per layer. A name `prefix` lets warehouses share a catalog."""

    spark: SparkSession
    folder: str
    prefix: str = ""

    def table(self, name: str) -> Table:
        return (
            _RawTable(self)
            if name == RAW
            else Table(self.spark, f"{self.folder}/{name}")
        )

    def tables(self) -> list[Table]:
        """Return all stored tables, including those not registered in the catalog."""
        names = sorted(files.names_in(self.spark, self.folder))
        return [self.table(name) for name in names if self.table(name).snapshot()]

    def catalog_name(self, name: str) -> str:
        return quoted(self.prefix + get_layer(name), name)

    def owns_layer_of(self, name: str) -> bool:
        database = self.prefix + get_layer(name)
        return catalog.get_database_location(
            self.spark, database
        ) == self._layer_folder(name)

    def claim_layer_of(self, name: str) -> None:
        """Create the layer's database. If it exists elsewhere, repoint it (trial only) or raise."""
        database = self.prefix + get_layer(name)
        catalog.create_database(self.spark, database, self._layer_folder(name))
        if self.owns_layer_of(name):
            return
        if not self.prefix.startswith(TRIAL_PREFIX):
            raise ValueError(
                f"{database} belongs to another warehouse; choose another prefix"
            )
        catalog.set_database_location(self.spark, database, self._layer_folder(name))

    def name_views(self, raw_snapshot: Snapshot) -> None:
        """Register the snapshot as the raw view and define the staging view on top of it."""
        raw_df = raw_snapshot.read([])
        self.name_view(RAW, catalog.build_snapshot_query(raw_snapshot), raw_df.columns)
        self.name_view(
            STAGING,
            build_staging_query(raw_df, self.catalog_name(RAW)),
            build_staging(raw_df).columns,
        )

    def name_view(self, name: str, query: str, columns: list[str]) -> None:
        self.claim_layer_of(name)
        view_name = self.catalog_name(name)
        catalog.name_view(
            self.spark,
            view_name,
            query,
            DESCRIPTIONS[name],
            get_column_descriptions(columns),
        )

    def published(self) -> dict[str, DataFrame]:
        """Read the raw table and all nine models through the catalog, as a SQL user would."""
        return {
            name: self.spark.table(self.catalog_name(name)) for name in DESCRIPTIONS
        }

    def _layer_folder(self, name: str) -> str:
        return files.qualify_path(
            self.spark, f"{self.folder}/_layers/{get_layer(name)}"
        )


class _RawTable(Table):
    """Raw table that refreshes the warehouse's views on each commit once they are published."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, f"{warehouse.folder}/{RAW}")
        self._warehouse = warehouse

    def commit(self, *arguments, **options) -> Snapshot:
        snapshot = super().commit(*arguments, **options)
        if self._warehouse.owns_layer_of(RAW):
            self._warehouse.name_views(snapshot)
        return snapshot


def create_warehouse(
    spark: SparkSession, data_dir: str, prefix: str = TRIAL_PREFIX
) -> Warehouse:
    """Create a warehouse seeded with a copy of the dataset's raw table."""
    warehouse = Warehouse(spark, new_folder_path(spark, "warehouse"), prefix)
    copy_raw_table(spark, data_dir, warehouse.table(RAW).folder)
    return warehouse
