WITH RECURSIVE pairs AS (
    SELECT id, case_number FROM incident_raw WHERE id IS NOT NULL
    UNION SELECT id, case_number FROM feed_changes WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM pairs AS a JOIN pairs AS b USING (case_number)
), reached (id, origin) AS (
    SELECT id, id FROM pairs
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
), members AS (
    SELECT id, min(origin) AS group_id FROM reached GROUP BY id
), sizes AS (
    SELECT group_id, count(DISTINCT id) AS n_ids, count(DISTINCT case_number) AS n_cases
    FROM members JOIN pairs USING (id) GROUP BY group_id
)
SELECT id, group_id, n_ids, n_cases FROM members JOIN sizes USING (group_id)
