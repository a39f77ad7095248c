-- The raw rows that have an id, under both their raw and their staged names.
SELECT *, id AS crime_id, date::DATE AS crime_date, primary_type AS crime_type,
    location_description AS location_type, district AS police_district,
    trim(year)::INT AS crime_year,
    coalesce(arrest, false) AS is_arrest, coalesce(domestic, false) AS is_domestic
FROM incident_raw WHERE id IS NOT NULL
