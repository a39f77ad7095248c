WITH batch AS (
    SELECT * EXCLUDE (reply_id, pull_id, page_no, record_no), [reply_id, record_no] AS arrival
    FROM {page_records} WHERE updated_on >= {raw_cursor}
)
SELECT * EXCLUDE (fate) FROM {merged_rows}
WHERE fate <> 'removed' AND ({raw_cursor} IS NOT NULL OR NOT EXISTS {full_load})
UNION ALL
SELECT * FROM {full_load} WHERE {raw_cursor} IS NULL
