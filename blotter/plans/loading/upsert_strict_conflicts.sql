WITH stored AS (SELECT row_number() OVER () AS row_no, * FROM incident_raw), contested AS (
    SELECT r.case_number, count(*) AS newer_records, max(b.updated_on) AS latest_update
    FROM stored AS r
    JOIN {normalize_feed} AS b ON b.case_number = r.case_number AND b.updated_on > r.updated_on
    GROUP BY r.row_no, r.case_number HAVING count(*) >= 2
)
SELECT case_number, count(*) AS conflicted_rows, max(newer_records) AS newer_records,
    max(latest_update) AS latest_update
FROM contested GROUP BY case_number
