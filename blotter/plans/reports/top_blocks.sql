SELECT police_district, crime_year, block, count(*) AS total_crimes,
    (rank() OVER so_far)::INT AS block_rank,
    (20000 * sum(count(*)) OVER so_far + sum(count(*)) OVER whole)
        // (2 * sum(count(*)) OVER whole) / 100 AS cumulative_pct
FROM {incidents} WHERE block IS NOT NULL AND district IS NOT NULL AND year IS NOT NULL
GROUP BY police_district, crime_year, block
WINDOW whole AS (PARTITION BY police_district, crime_year), so_far AS (whole ORDER BY count(*) DESC)
QUALIFY block_rank <= 10
