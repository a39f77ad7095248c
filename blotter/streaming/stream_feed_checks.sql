SELECT batch_date, count(*) AS n_records, count(*) - count(id) AS null_ids,
    count(*) - count(case_number) AS null_case_numbers, count(*) - count(updated_on) AS null_updates,
    count(DISTINCT id) FILTER (of_id > 1) AS repeated_ids, max(updated_on) AS latest_update,
    if(null_ids + null_case_numbers + null_updates + repeated_ids = 0, 'pass', 'error') AS status
FROM (SELECT *, count(*) OVER (PARTITION BY batch_date, id) AS of_id FROM {typed_changes})
GROUP BY batch_date
