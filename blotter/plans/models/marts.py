"""The seven marts. Each takes staged incidents or `count_by` totals at its grain or finer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_first, month

from blotter.operators.ranking import with_period_change, top_k_with_ties
from blotter.plans.models.counting import arrest_rate, count_by
from blotter.plans.models.staging import read_incidents

TOP_DISTRICTS = 10
TOP_HOTSPOTS = 20


def with_month(incidents: DataFrame) -> DataFrame:
    """Add `crime_month`, unless pre-aggregated input already has it."""
    if "crime_month" in incidents.columns:
        return incidents
    return incidents.withColumn("crime_month", month("crime_date"))


def _count_crimes_and_arrests(incidents: DataFrame, *keys: str) -> DataFrame:
    return count_by(incidents, *keys).select(*keys, "total_crimes", "total_arrests")


def by_type(incidents: DataFrame) -> DataFrame:
    """Count incidents and arrests by year and offense type, and add the arrest rate."""
    type_counts = _count_crimes_and_arrests(incidents, "crime_year", "crime_type")
    return type_counts.withColumn("total_arrests_pct", arrest_rate())


def by_district_area(incidents: DataFrame) -> DataFrame:
    """Count incidents, arrests and domestic cases by police district and community area."""
    return count_by(incidents, "police_district", "community_area")


def by_location_type(incidents: DataFrame) -> DataFrame:
    """Count incidents, arrests and domestic cases by location type."""
    return count_by(incidents, "location_type")


def monthly_trend(incidents: DataFrame) -> DataFrame:
    """Count incidents and arrests by source-reported year and month of the incident date."""
    dated = with_month(incidents).filter(col("crime_month").isNotNull())
    return _count_crimes_and_arrests(dated, "crime_year", "crime_month")


def top_districts(incidents: DataFrame, k: int = TOP_DISTRICTS) -> DataFrame:
    """Return each year's top `k` districts by incident count, with arrest rates, including ties."""
    district_counts = _count_crimes_and_arrests(
        incidents, "police_district", "crime_year"
    )
    with_arrest_rate = district_counts.withColumn("arrests_rate_pct", arrest_rate())
    return top_k_with_ties(with_arrest_rate, ["crime_year"], "total_crimes", k)


def hotspots(incidents: DataFrame, k: int = TOP_HOTSPOTS) -> DataFrame:
    """Return each year's top `k` (community area, offense type) pairs by count, including ties."""
    incidents_with_area = incidents.filter(col("community_area").isNotNull())
    area_type_counts = count_by(
        incidents_with_area, "community_area", "crime_type", "crime_year"
    )
    ranked = top_k_with_ties(
        area_type_counts, ["crime_year"], "total_crimes", k, rank="hotspot_rank"
    )
    return ranked.withColumnRenamed("total_domestic_cases", "domestic_crimes")


def year_over_year(incidents: DataFrame) -> DataFrame:
    """Return yearly totals with the change from the nearest earlier year that has incidents."""
    yearly_counts = _count_crimes_and_arrests(
        incidents.filter(col("crime_year").isNotNull()), "crime_year"
    )
    renames = {
        "previous": "prev_year_crimes",
        "change": "yoy_change",
        "change_pct": "yoy_change_pct",
    }
    with_change = with_period_change(yearly_counts, "crime_year", "total_crimes")
    return with_change.drop("previous_period").withColumnsRenamed(renames)


def mart_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident counts and arrest rates by year and offense type."""
    mart = by_type(read_incidents(spark, data_dir))
    return mart.orderBy(desc_nulls_first("crime_year"), desc("total_crimes"))


def mart_by_district_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all-time incident counts by district and community area, highest first."""
    return by_district_area(read_incidents(spark, data_dir)).orderBy(
        desc("total_crimes")
    )


def mart_by_location_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all-time incident counts by location type, highest first."""
    return by_location_type(read_incidents(spark, data_dir)).orderBy(
        desc("total_crimes")
    )


def mart_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly incident and arrest counts for each year."""
    mart = monthly_trend(read_incidents(spark, data_dir))
    return mart.orderBy(desc_nulls_first("crime_year"), "crime_month")


def mart_top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each year's top ten police districts by incident count."""
    mart = top_districts(read_incidents(spark, data_dir))
    return mart.orderBy(asc_nulls_last("crime_year"), "rank")


def mart_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each year's top twenty (community area, offense type) pairs by incident count."""
    mart = hotspots(read_incidents(spark, data_dir))
    return mart.orderBy(desc_nulls_first("crime_year"), "hotspot_rank")


def mart_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year-over-year change in incident counts."""
    return year_over_year(read_incidents(spark, data_dir)).orderBy("crime_year")
