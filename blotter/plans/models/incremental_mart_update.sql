WITH merged AS {upsert_newer_wins}, old AS {mart_by_type},
    new AS (WITH incident_raw AS (SELECT * FROM merged) SELECT * FROM {mart_by_type})
SELECT new.*, new.total_crimes - coalesce(old.total_crimes, 0) AS crimes_change
FROM new LEFT JOIN old ON old.crime_year IS NOT DISTINCT FROM new.crime_year
    AND old.crime_type IS NOT DISTINCT FROM new.crime_type
