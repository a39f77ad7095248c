"""Yearly rankings of areas, districts and blocks, and rank changes over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    explode,
    row_number,
    when,
)

from blotter.functions.ratios import percent, rate
from blotter.operators.skew import salted_join
from blotter.plans.models.counting import count_by
from blotter.plans.models.marts import TOP_DISTRICTS, hotspots
from blotter.plans.models.staging import read_incidents
from blotter.sources.dataset import read_table
from blotter.storage.scratch import materialize


def compute_per_capita_rates(incidents: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute incidents per 1,000 residents for every area in `areas`, ranked within each year."""
    keys = ["community_area", "crime_year"]
    counts = materialize(
        count_by(incidents, *keys).select(*keys, "total_crimes"), "area-years"
    )
    years = counts.agg(collect_set("crime_year")).scalar()
    yearly_rates = (
        areas.withColumn("years", years)
        .withColumn("crime_year", explode("years"))
        .join(counts, keys, "left")
        .fillna({"total_crimes": 0})
        .withColumn(
            "crimes_per_1000", rate(col("total_crimes"), col("residents"), per=1000)
        )
    )
    rank = F.rank().over(
        Window.partitionBy("crime_year").orderBy(desc("crimes_per_1000"))
    )
    return yearly_rates.select(
        "community_area",
        "crime_year",
        "area_name",
        "total_crimes",
        "crimes_per_1000",
        when(col("crimes_per_1000").isNotNull(), rank).alias("rate_rank"),
    )


def compute_rank_changes(incidents: DataFrame) -> DataFrame:
    """Compare each district's yearly rank to its rank in the immediately preceding year."""
    dated_incidents = incidents.filter(col("crime_year").isNotNull())
    rank_window = Window.partitionBy("crime_year").orderBy(desc("total_crimes"))
    year = col("crime_year").cast("long")
    prev_year_window = (
        Window.partitionBy("police_district").orderBy(year).rangeBetween(-1, -1)
    )
    ranked = (
        count_by(dated_incidents, "police_district", "crime_year")
        .select("police_district", "crime_year", "total_crimes")
        .withColumn("rank", F.rank().over(rank_window))
        .withColumn("prev_rank", F.max("rank").over(prev_year_window))
        .withColumn("rank_change", col("prev_rank") - col("rank"))
    )
    is_top = col("rank") <= TOP_DISTRICTS
    was_top = col("prev_rank") <= TOP_DISTRICTS
    movement = (
        when(is_top & was_top, "stayed").when(is_top, "entered").when(was_top, "left")
    )
    return ranked.withColumn("top_ten", movement.otherwise("outside"))


def find_hotspot_streaks(yearly_hotspots: DataFrame) -> DataFrame:
    """Find streaks of consecutive years in the hotspot mart for each area and offense type."""
    keys = ("community_area", "crime_type")
    year = col("crime_year").cast("long")
    # Gaps and islands: year minus row number is constant within a streak.
    streak_id = year - row_number().over(Window.partitionBy(*keys).orderBy(year))
    return (
        yearly_hotspots.filter(col("crime_year").isNotNull())
        .withColumn("run", streak_id)
        .groupBy(*keys, "run")
        .agg(
            F.min("crime_year").alias("first_year"),
            F.max("crime_year").alias("last_year"),
            count("*").cast("int").alias("n_years"),
            F.min("hotspot_rank").alias("best_rank"),
            F.sum("total_crimes").alias("total_crimes"),
        )
        .drop("run")
    )


def rank_top_blocks(incidents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` blocks per district and year, including ties, with cumulative shares.

    Ranks and shares depend only on a block's count, so they are computed per distinct count value.
    This avoids sorting a district's blocks in a single task, even if nearly all of them tie.
    """
    keys = ["police_district", "crime_year"]
    valid_incidents = incidents.select(
        *keys, col("incident_occured_block").alias("block")
    ).dropna()
    block_counts = valid_incidents.groupBy(*keys, "block").agg(
        count("*").alias("total_crimes")
    )
    block_counts = materialize(block_counts, "blocks")

    district_year_window = Window.partitionBy(*keys)
    cumulative_window = district_year_window.orderBy(desc("total_crimes"))
    n_blocks = col("count")
    n_crimes = col("count") * col("total_crimes")
    top_ranks = (
        block_counts.groupBy(*keys, "total_crimes")
        .count()
        .select(
            *keys,
            "total_crimes",
            (F.sum(n_blocks).over(cumulative_window) - n_blocks + 1).alias(
                "block_rank"
            ),
            F.sum(n_crimes).over(cumulative_window).alias("so_far"),
            F.sum(n_crimes).over(district_year_window).alias("in_all"),
        )
        .filter(col("block_rank") <= k)
    )
    return salted_join(block_counts, top_ranks, [*keys, "total_crimes"]).select(
        *keys,
        "block",
        "total_crimes",
        col("block_rank").cast("int"),
        percent(col("so_far"), col("in_all")).alias("cumulative_pct"),
    )


def area_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report neighborhoods ranked by per-capita incident rate."""
    areas = read_table(spark, data_dir, "community_areas")
    return compute_per_capita_rates(read_incidents(spark, data_dir), areas)


def district_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly rank changes by district, including which entered or left the top ten."""
    return compute_rank_changes(read_incidents(spark, data_dir))


def hotspot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the consecutive years each area and offense type stayed in the top twenty."""
    return find_hotspot_streaks(hotspots(read_incidents(spark, data_dir)))


def top_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten street blocks by incident count for each district and year."""
    return rank_top_blocks(read_incidents(spark, data_dir))
