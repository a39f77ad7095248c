SELECT column_name, code, count(*) AS n_rows, min(date)::DATE AS first_seen,
    max(date)::DATE AS last_seen
FROM (
    SELECT 'iucr' AS column_name, iucr AS code, date
        FROM incident_raw ANTI JOIN offense_codes USING (iucr)
    UNION ALL SELECT 'beat', beat, date FROM incident_raw ANTI JOIN police_beats USING (beat)
    UNION ALL SELECT 'district', district, date
        FROM incident_raw ANTI JOIN police_beats USING (district)
    UNION ALL SELECT 'community_area', community_area, date
        FROM incident_raw ANTI JOIN community_areas USING (community_area)
)
WHERE code IS NOT NULL GROUP BY ALL
