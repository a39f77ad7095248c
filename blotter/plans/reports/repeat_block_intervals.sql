SELECT crime_id, block, date AS occurred_at,
    max(date) OVER (
        on_block RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS previous_at,
    count(*) OVER (
        on_block RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS prior_30_days
FROM {incidents} WHERE block IS NOT NULL AND date IS NOT NULL
WINDOW on_block AS (PARTITION BY block ORDER BY date)
