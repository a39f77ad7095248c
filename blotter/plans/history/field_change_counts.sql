WITH versions AS (
    SELECT * EXCLUDE (change_id, batch_date) FROM {typed_changes}
    WHERE case_number IS NOT NULL AND updated_on IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY case_number, updated_on ORDER BY id DESC NULLS LAST, change_id DESC
    ) = 1
), revisions AS (
    SELECT to_json(old) AS old, to_json(new) AS new
    FROM versions AS new
    ASOF JOIN versions AS old ON new.case_number = old.case_number AND new.updated_on > old.updated_on
), compared AS (
    SELECT column_name, old ->> column_name AS was, new ->> column_name AS now, new
    FROM (DESCRIBE incident_raw) LEFT JOIN revisions ON true
)
SELECT column_name AS field, count(new) AS n_revisions,
    count(*) FILTER (was IS DISTINCT FROM now) AS n_changed,
    count(now) FILTER (was IS NULL) AS n_filled, count(was) FILTER (now IS NULL) AS n_cleared
FROM compared WHERE column_name NOT IN ('case_number', 'updated_on') GROUP BY column_name
