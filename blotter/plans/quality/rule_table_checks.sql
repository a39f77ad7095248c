WITH table_rows (table_name, content) AS (
    SELECT 'incident_raw', to_json(t) FROM incident_raw AS t
    UNION ALL SELECT 'feed_changes', to_json(t) FROM feed_changes AS t
), known_columns AS (
    SELECT 'incident_raw' AS table_name, column_name, column_type FROM (DESCRIBE incident_raw)
    UNION ALL SELECT 'feed_changes', column_name, column_type FROM (DESCRIBE feed_changes)
), counted AS (
    SELECT rule_id, rule_kind, accepted, count(content) AS n,
        -- The two zeros are written differently, but are one number.
        if(column_type = 'DOUBLE' AND (content ->> column_name) = '-0.0', '0.0',
            content ->> column_name) AS value
    FROM check_rules JOIN known_columns USING (table_name, column_name)
    LEFT JOIN table_rows USING (table_name)
    WHERE rule_kind IN ('not_null', 'unique')
        OR rule_kind = 'accepted_values' AND column_type IN ('VARCHAR', 'BOOLEAN')
    GROUP BY ALL
), results AS (
    SELECT rule_id, CASE rule_kind
        WHEN 'not_null' THEN coalesce(sum(n) FILTER (value IS NULL), 0)
        WHEN 'unique' THEN count(value) FILTER (n > 1)
        ELSE count(value) FILTER (list_contains(accepted, value) IS NOT TRUE)
    END::BIGINT AS failures
    FROM counted GROUP BY rule_id, rule_kind
)
SELECT rule_id, table_name, column_name, rule_kind, graded AS severity, failures,
    CASE WHEN failures IS NULL THEN 'invalid' WHEN failures = 0 THEN 'pass' ELSE graded END AS status
FROM (SELECT *, if(severity = 'warn', 'warn', 'error') AS graded FROM check_rules)
LEFT JOIN results USING (rule_id)
