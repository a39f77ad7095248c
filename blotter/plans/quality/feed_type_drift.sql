WITH seen AS (
    SELECT field,
        CASE
            WHEN value_type = 'VARCHAR' THEN 'string'
            WHEN value_type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(value_type)
            ELSE 'number'
        END AS json_type,
        count(*) AS n_records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM (
        SELECT * FROM {page_fields}
        QUALIFY key_no = max(key_no) OVER (PARTITION BY reply_id, record_no, field)
    )
    GROUP BY ALL
)
SELECT *, json_type IS NOT DISTINCT FROM (
    SELECT first(json_type ORDER BY n_records DESC, json_type) FROM seen AS other
    WHERE other.field = seen.field AND other.json_type <> 'null'
) AS is_usual
FROM seen
