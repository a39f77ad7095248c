-- The staging model without `loaded_at`, which differs from run to run.
SELECT crime_id, case_number, crime_date, block AS incident_occured_block, iucr, crime_type,
    description AS crime_description, location_type, is_arrest, is_domestic, beat, police_district,
    ward, community_area, fbi_code, crime_year, updated_on::DATE AS updated_on, latitude, longitude
FROM {incidents}
