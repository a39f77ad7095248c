SELECT table_name, high_water_mark,
    strftime(high_water_mark, '%Y-%m-%dT%H:%M:%S.000') AS cursor_text,
    if(high_water_mark IS NULL, 'full', 'incremental') AS load_mode
FROM (
    SELECT 'incident_raw' AS table_name, max(updated_on) AS high_water_mark FROM incident_raw
    UNION ALL
    SELECT 'incident_archive', max(updated_on) FROM {converted_archive}
)
