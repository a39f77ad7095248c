WITH incident_raw AS (SELECT * FROM incident_archive),
converted AS (
    SELECT * EXCLUDE (reply_id, pull_id, page_no, record_no) REPLACE (
        try_cast(epoch_us(date)::HUGEINT * 1000 AS BIGINT) AS date,
        try_cast(epoch_us(updated_on)::HUGEINT * 1000 AS BIGINT) AS updated_on,
        CASE WHEN arrest THEN 'True' WHEN NOT arrest THEN 'False' END AS arrest,
        CASE WHEN domestic THEN 'True' WHEN NOT domestic THEN 'False' END AS domestic
    ), [reply_id, record_no] AS arrival
    FROM {page_records}
),
since AS (
    SELECT latest - (latest % 1000000000 + 1000000000) % 1000000000
    FROM (SELECT max(updated_on)::HUGEINT AS latest FROM incident_archive)
),
batch AS (SELECT * FROM converted WHERE updated_on >= (FROM since))
SELECT * EXCLUDE (fate) FROM {merged_rows}
WHERE fate <> 'removed' AND ((FROM since) IS NOT NULL OR NOT EXISTS (FROM converted))
UNION ALL
SELECT * EXCLUDE (arrival) FROM converted WHERE (FROM since) IS NULL
