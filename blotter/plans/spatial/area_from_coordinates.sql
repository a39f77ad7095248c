WITH located AS {located_incidents}, edges AS (
    SELECT community_area, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
    FROM community_areas
    WHERE len(boundary) >= 3 AND len(boundary)
        = len(list_filter(boundary, lambda c: isfinite(c.latitude) AND isfinite(c.longitude)))
), containing AS (
    SELECT p.latitude, p.longitude, community_area
    FROM (SELECT DISTINCT latitude, longitude FROM located) AS p
    JOIN edges ON p.latitude >= least(a.latitude, b.latitude)
        AND p.latitude < greatest(a.latitude, b.latitude)
    WHERE p.longitude < a.longitude
        + (p.latitude - a.latitude) / (b.latitude - a.latitude) * (b.longitude - a.longitude)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT crime_id, latitude, longitude, community_area AS recorded_area, located_area,
    CASE
        WHEN located_area IS NULL THEN 'outside'
        WHEN recorded_area IS NULL THEN 'filled'
        WHEN recorded_area = located_area THEN 'agrees'
        ELSE 'differs'
    END AS verdict
FROM located LEFT JOIN (
    SELECT latitude, longitude, min(community_area) AS located_area FROM containing GROUP BY ALL
) USING (latitude, longitude)
