WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (latitude + 0 AS latitude, longitude + 0 AS longitude) FROM incident_raw)
    ) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM incident_raw) AS n_rows,
    (SELECT count(*) FROM incident_raw) - coalesce(sum(n), 0)::BIGINT AS n_null,
    count(value) AS n_distinct,
    if(column_type = 'VARCHAR', max(length(value)), NULL)::INT AS max_length,
    if(column_type = 'VARCHAR', first(value ORDER BY n DESC, value), NULL) AS top_value,
    if(column_type = 'VARCHAR', max(n), NULL) AS top_count
FROM (DESCRIBE incident_raw) LEFT JOIN counted USING (column_name)
GROUP BY column_name, column_type
