SELECT trim(year)::INT AS crime_year,
    count(*) FILTER (fate = 'removed') AS rows_removed,
    count(*) FILTER (fate = 'added') AS rows_added,
    bool_or(fate <> 'kept') AS is_rewritten,
    count(*) FILTER (fate <> 'removed') AS fact_rows,
    count(*) FILTER (fate <> 'removed' AND arrest) AS total_arrests
FROM {merged_changes} WHERE id IS NOT NULL GROUP BY ALL
