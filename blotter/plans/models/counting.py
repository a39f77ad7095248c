"""Count aggregations shared by the reports: incidents, arrests and domestic cases."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from blotter.functions.ratios import percent
from blotter.storage.scratch import materialize

TOTAL_COLUMNS = ("total_crimes", "total_arrests", "total_domestic_cases")

Grain = tuple[str, ...]


def total_aggregates(df: DataFrame) -> list[Column]:
    """Return the aggregates for `TOTAL_COLUMNS`, over incidents or finer-grained totals."""
    if TOTAL_COLUMNS[0] in df.columns:
        return [F.sum(name).alias(name) for name in TOTAL_COLUMNS if name in df.columns]
    counts = (F.count("*"), count_if("is_arrest"), count_if("is_domestic"))
    return [count.alias(name) for count, name in zip(counts, TOTAL_COLUMNS)]


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute `TOTAL_COLUMNS` grouped by `keys`. Null keys form their own groups."""
    return df.groupBy(*keys).agg(*total_aggregates(df))


def count_by_grains(
    incidents: DataFrame, grains: Iterable[Grain]
) -> dict[Grain, DataFrame]:
    """Compute `count_by` at several grains in a single pass over the incidents."""
    grains = list(dict.fromkeys(grains))
    keys = sorted({key for grain in grains for key in grain})
    grouped = incidents.groupingSets([list(grain) for grain in grains], *keys)
    counts = materialize(
        grouped.agg(*total_aggregates(incidents), F.grouping_id().alias("_id")),
        "counts",
    )

    def select_grain(grain: Grain) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )
        return counts.filter(col("_id") == grouping_id).select(*grain, *TOTAL_COLUMNS)

    return {grain: select_grain(grain) for grain in grains}


def arrest_rate() -> Column:
    return percent(col("total_arrests"), col("total_crimes"))
