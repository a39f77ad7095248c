-- The 45 checks with the size of each checked table, from a count of every value of every column.
WITH model_rows (table_name, content) AS (
    SELECT 'incident_raw', to_json(t) FROM incident_raw AS t
    UNION ALL SELECT 'stage_incidents', to_json(t) FROM {stage_incidents} AS t
    UNION ALL SELECT 'fact_incidents', to_json(t) FROM {fact_incidents} AS t
    UNION ALL SELECT 'mart_by_type', to_json(t) FROM {mart_by_type} AS t
    UNION ALL SELECT 'mart_by_district_area', to_json(t) FROM {mart_by_district_area} AS t
    UNION ALL SELECT 'mart_monthly_trend', to_json(t) FROM {mart_monthly_trend} AS t
    UNION ALL SELECT 'mart_top_districts', to_json(t) FROM {mart_top_districts} AS t
    UNION ALL SELECT 'mart_hotspots', to_json(t) FROM {mart_hotspots} AS t
    UNION ALL SELECT 'mart_year_over_year', to_json(t) FROM {mart_year_over_year} AS t
), declared (table_name, rule, severity, accepted, column_names) AS (
    VALUES
    ('incident_raw', 'not_null', 'error', NULL, ['id', 'case_number', 'updated_on']),
    ('incident_raw', 'unique', 'error', NULL, ['id']),
    ('stage_incidents', 'not_null', 'error', NULL,
        ['crime_id', 'case_number', 'crime_date', 'is_arrest', 'is_domestic', 'updated_on']),
    ('stage_incidents', 'unique', 'error', NULL, ['crime_id']),
    ('stage_incidents', 'accepted_values', 'error', ['true', 'false'], ['is_arrest', 'is_domestic']),
    ('fact_incidents', 'not_null', 'error', NULL, [
        'crime_id', 'case_number', 'crime_date', 'is_arrest', 'is_domestic', 'crime_year',
        'crime_type']),
    ('fact_incidents', 'unique', 'error', NULL, ['crime_id']),
    ('fact_incidents', 'accepted_values', 'error', ['true', 'false'], ['is_arrest', 'is_domestic']),
    ('mart_by_type', 'not_null', 'error', NULL,
        ['crime_type', 'crime_year', 'total_crimes', 'total_arrests_pct']),
    ('mart_by_district_area', 'not_null', 'warn', NULL, ['police_district', 'community_area']),
    ('mart_by_district_area', 'not_null', 'error', NULL, ['total_crimes']),
    ('mart_monthly_trend', 'not_null', 'error', NULL, ['crime_year', 'crime_month', 'total_crimes']),
    ('mart_monthly_trend', 'accepted_values', 'error', range(1, 13)::VARCHAR[], ['crime_month']),
    ('mart_top_districts', 'not_null', 'error', NULL, ['police_district', 'crime_year', 'rank']),
    ('mart_top_districts', 'accepted_values', 'error', range(1, 11)::VARCHAR[], ['rank']),
    ('mart_hotspots', 'not_null', 'warn', NULL, ['community_area']),
    ('mart_hotspots', 'not_null', 'error', NULL, ['crime_year', 'hotspot_rank']),
    ('mart_hotspots', 'accepted_values', 'error', range(1, 21)::VARCHAR[], ['hotspot_rank']),
    ('mart_year_over_year', 'not_null', 'error', NULL, ['crime_year', 'total_crimes']),
    ('mart_year_over_year', 'unique', 'error', NULL, ['crime_year'])
), counted AS (
    SELECT table_name, column_name, rule, severity, accepted,
        content ->> column_name AS value, count(content) AS n
    FROM (SELECT *, unnest(column_names) AS column_name FROM declared)
    LEFT JOIN model_rows USING (table_name) GROUP BY ALL
)
SELECT table_name, column_name, rule, severity,
    CASE rule
        WHEN 'not_null' THEN coalesce(sum(n) FILTER (value IS NULL), 0)
        WHEN 'unique' THEN count(value) FILTER (n > 1)
        ELSE count(value) FILTER (NOT list_contains(accepted, value))
    END::BIGINT AS failures,
    if(failures = 0, 'pass', severity) AS status, sum(n)::BIGINT AS table_rows
FROM counted GROUP BY table_name, column_name, rule, severity
