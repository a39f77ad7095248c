WITH loaded AS MATERIALIZED {incremental_load}
SELECT * FROM (WITH incident_raw AS (SELECT * FROM loaded) SELECT * FROM {checked_tables})
