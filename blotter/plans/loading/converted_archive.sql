-- The archive with the types of the raw table.
SELECT * REPLACE (
    make_timestamp((date - (date % 1000 + 1000) % 1000) // 1000) AS date,
    make_timestamp((updated_on - (updated_on % 1000 + 1000) % 1000) // 1000) AS updated_on,
    CASE lower(arrest) WHEN 'true' THEN true WHEN 'false' THEN false END AS arrest,
    CASE lower(domestic) WHEN 'true' THEN true WHEN 'false' THEN false END AS domestic
)
FROM incident_archive
