WITH placed AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM {located_incidents}
    WHERE date IS NOT NULL AND crime_type IS NOT NULL
)
SELECT crime_id, crime_type, crime_date, count(*) FILTER (days_earlier > 0) AS n_precursors,
    min(nullif(days_earlier, 0)) AS days_since_precursor
FROM placed JOIN {near_pairs} USING (row_no) GROUP BY row_no, crime_id, crime_type, crime_date
