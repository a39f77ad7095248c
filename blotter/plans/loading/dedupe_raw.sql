SELECT *, count(*) OVER (PARTITION BY id) - 1 AS rows_removed
FROM incident_raw WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    -- DuckDB puts nulls last in either direction.
    PARTITION BY id
    ORDER BY updated_on DESC, case_number DESC, date DESC, block DESC, iucr DESC, primary_type DESC,
        description DESC, location_description DESC, arrest DESC, domestic DESC, beat DESC,
        district DESC, ward DESC, community_area DESC, fbi_code DESC, year DESC, latitude DESC,
        longitude DESC
) = 1
