WITH RECURSIVE placed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM {located_incidents}
    WHERE date IS NOT NULL AND crime_type IS NOT NULL
), links AS MATERIALIZED (
    SELECT unnest([row_no, other]) AS row_no, unnest([other, row_no]) AS other FROM {near_pairs}
), reached (row_no, origin) AS (
    SELECT row_no, row_no FROM links GROUP BY row_no HAVING min(other) = row_no
    UNION SELECT other, origin FROM reached JOIN links USING (row_no) WHERE origin < other
)
SELECT crime_type, min(id) AS smallest_id, count(*) AS n_incidents,
    count(*) FILTER (is_arrest) AS total_arrests,
    min(crime_date) AS first_date, max(crime_date) AS last_date
FROM placed JOIN (SELECT row_no, min(origin) AS series FROM reached GROUP BY row_no) USING (row_no)
GROUP BY series, crime_type HAVING count(*) >= 2
