WITH both_sides AS (
    SELECT *, 1 AS side FROM incident_raw
    UNION ALL
    SELECT *, -1 FROM {converted_archive}
),
unbalanced AS (
    SELECT DISTINCT case_number
    FROM (SELECT * EXCLUDE (side), sum(side) AS balance FROM both_sides GROUP BY ALL)
    WHERE balance <> 0
),
texts AS (SELECT case_number, side, COLUMNS(* EXCLUDE (case_number, side))::VARCHAR FROM both_sides),
one_sided AS (
    SELECT DISTINCT case_number, field
    FROM texts UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (case_number, side))))
    GROUP BY case_number, field, value
    HAVING min(side) = max(side)
),
field_order AS (
    SELECT column_name AS field, row_number() OVER () AS place FROM (DESCRIBE incident_raw)
),
cases AS (
    SELECT case_number, count(*) FILTER (side = 1) AS raw_rows,
        count(*) FILTER (side = -1) AS archive_rows
    FROM both_sides GROUP BY case_number
)
SELECT *,
    CASE
        WHEN archive_rows = 0 THEN 'only_raw'
        WHEN raw_rows = 0 THEN 'only_archive'
        WHEN EXISTS (FROM unbalanced AS u WHERE u.case_number IS NOT DISTINCT FROM c.case_number)
            THEN 'different'
        ELSE 'same'
    END AS status,
    CASE WHEN raw_rows > 0 AND archive_rows > 0 THEN (
        SELECT coalesce(string_agg(field, ',' ORDER BY place), '')
        FROM one_sided AS o JOIN field_order USING (field)
        WHERE o.case_number IS NOT DISTINCT FROM c.case_number
    ) END AS differing_fields
FROM cases AS c
