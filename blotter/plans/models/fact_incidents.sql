SELECT crime_id, case_number, crime_date, crime_year, month(crime_date)::INT AS crime_month,
    (isodow(crime_date) % 7)::INT AS crime_day_of_week, incident_occured_block, police_district,
    ward, community_area, location_type, latitude, longitude, iucr, crime_type, crime_description,
    fbi_code, is_arrest, is_domestic, updated_on
FROM {stage_incidents}
