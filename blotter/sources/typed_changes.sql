-- The delivered changes, typed, with their arrival number and delivery day.
WITH sent AS (SELECT * EXCLUDE (location) FROM feed_changes)
SELECT * EXCLUDE (times, numbers) FROM {typed_records}
