WITH model_rows (model_name, crimes, arrests) AS (
    SELECT 'stage_incidents', 1, is_arrest::INT FROM {stage_incidents}
    UNION ALL SELECT 'fact_incidents', 1, is_arrest::INT FROM {fact_incidents}
    UNION ALL SELECT 'mart_by_type', total_crimes, total_arrests FROM {mart_by_type}
    UNION ALL SELECT 'mart_by_district_area', total_crimes, total_arrests
        FROM {mart_by_district_area}
    UNION ALL SELECT 'mart_by_location_type', total_crimes, total_arrests
        FROM {mart_by_location_type}
    UNION ALL SELECT 'mart_monthly_trend', total_crimes, total_arrests FROM {mart_monthly_trend}
    UNION ALL SELECT 'mart_top_districts', total_crimes, total_arrests FROM {mart_top_districts}
    UNION ALL SELECT 'mart_hotspots', total_crimes, total_arrests FROM {mart_hotspots}
    UNION ALL SELECT 'mart_year_over_year', total_crimes, total_arrests FROM {mart_year_over_year}
), models AS (
    SELECT unnest([
        'stage_incidents', 'fact_incidents', 'mart_by_type', 'mart_by_district_area',
        'mart_by_location_type', 'mart_monthly_trend', 'mart_top_districts', 'mart_hotspots',
        'mart_year_over_year'
    ]) AS model_name
)
SELECT model_name,
    if(model_name = 'stage_incidents', 'staging', 'marts') AS layer,
    if(model_name = 'stage_incidents', 'view', 'table') AS stored_as,
    count(crimes) AS row_count, coalesce(sum(crimes), 0)::BIGINT AS total_crimes,
    coalesce(sum(arrests), 0)::BIGINT AS total_arrests
FROM models LEFT JOIN model_rows USING (model_name) GROUP BY model_name
