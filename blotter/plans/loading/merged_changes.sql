-- `merged_rows` for all delivered changes as one batch.
WITH batch AS (SELECT * RENAME (change_id AS arrival) FROM {normalize_feed})
SELECT * FROM {merged_rows}
