"""Column descriptions for the raw table and the models."""

from collections.abc import Iterable

# Maps a column's names across layers to their shared description.
_COLUMN_DESCRIPTIONS = {
    ("id", "crime_id"): "Identifies the record at the source",
    ("case_number",): "The police case that the record belongs to; loads match on it",
    ("date", "crime_date"): "When the incident happened, by the local clock",
    (
        "block",
        "incident_occured_block",
    ): "The street block, with the house number masked",
    ("iucr",): "The code of the offense",
    ("primary_type", "crime_type"): "The type of the offense",
    ("description", "crime_description"): "The subtype of the offense",
    ("location_description", "location_type"): "The kind of place",
    (
        "arrest",
        "is_arrest",
    ): "Whether someone was arrested; the models read unknown as no",
    (
        "domestic",
        "is_domestic",
    ): "Whether the case is domestic; the models read unknown as no",
    ("beat",): "The patrol beat, the smallest police area",
    ("district", "police_district"): "The police district",
    ("ward",): "The electoral ward",
    ("community_area",): "The code of the neighborhood",
    ("fbi_code",): "The wider class of the offense",
    (
        "year",
        "crime_year",
    ): "The year that the source gives, which can differ from the date's",
    ("updated_on",): "When the source last changed the record; its version",
    ("latitude",): "Degrees north",
    ("longitude",): "Degrees east",
    ("loaded_at",): "When the view was read",
    ("crime_month",): "The month of the incident's date, 1 to 12",
    ("crime_day_of_week",): "0 for Sunday to 6 for Saturday",
    ("total_crimes",): "The number of incidents",
    ("total_arrests",): "The number of incidents with an arrest",
    ("total_domestic_cases", "domestic_crimes"): "The number of domestic incidents",
    (
        "total_arrests_pct",
        "arrests_rate_pct",
    ): "The percentage of incidents with an arrest",
    (
        "rank",
        "hotspot_rank",
    ): "1 plus the number of the year's groups with more incidents",
    ("prev_year_crimes",): "The incidents of the nearest earlier year that has any",
    ("yoy_change",): "The change in incidents since that year",
    ("yoy_change_pct",): "That change as a percentage of the earlier year's incidents",
}
_DESCRIPTION_BY_COLUMN = {
    name: description
    for names, description in _COLUMN_DESCRIPTIONS.items()
    for name in names
}

_UNLISTED_DESCRIPTION = (
    "A field that the feed sent without being declared, as it was written"
)


def get_column_descriptions(columns: Iterable[str]) -> dict[str, str]:
    return {
        name: _DESCRIPTION_BY_COLUMN.get(name.lower(), _UNLISTED_DESCRIPTION)
        for name in columns
    }
