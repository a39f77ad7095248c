SELECT ['beat', 'sector', 'district', 'city'][bit_count(grouping(b.district, b.sector, b.beat)) + 1]
        AS level,
    b.district, b.sector, b.beat, count(*) AS total_crimes,
    count(*) FILTER (is_arrest) AS total_arrests,
    count(*) FILTER (is_domestic) AS total_domestic_cases
FROM {incidents} AS i LEFT JOIN police_beats AS b ON b.beat = i.beat
GROUP BY ROLLUP (b.district, b.sector, b.beat) HAVING count(*) > 0
