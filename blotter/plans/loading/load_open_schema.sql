-- Every value is parsed as a time and as a number, and its column decides which one counts.
WITH sent AS (
    SELECT upper(field) AS column_name, value,
        value AS date, value AS updated_on, value AS latitude, value AS longitude
    FROM {page_fields}
    WHERE upper(field) <> 'LOCATION' AND NOT starts_with(upper(field), ':@COMPUTED_REGION_')
    QUALIFY key_no = max(key_no) OVER (PARTITION BY reply_id, record_no, upper(field))
)
SELECT column_name, (SELECT count(*) FROM {page_objects}) AS n_rows,
    CASE
        WHEN column_name IN ('DATE', 'UPDATED_ON') THEN count(date)
        WHEN column_name IN ('LATITUDE', 'LONGITUDE') THEN count(latitude)
        ELSE count(value)
    END AS n_filled
FROM {typed_records} GROUP BY column_name
