WITH ranked AS {ranked_districts}
SELECT d.police_district, d.crime_year, d.total_crimes, d.rank, p.rank AS prev_rank,
    p.rank - d.rank AS rank_change,
    if(d.rank <= 10, if(p.rank <= 10, 'stayed', 'entered'), if(p.rank <= 10, 'left', 'outside'))
        AS top_ten
FROM ranked AS d LEFT JOIN ranked AS p
    ON p.police_district IS NOT DISTINCT FROM d.police_district AND p.crime_year = d.crime_year::BIGINT - 1
WHERE d.crime_year IS NOT NULL
