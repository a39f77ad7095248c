-- The rows of `sent` with times and coordinates parsed; a bad value becomes null.
SELECT * REPLACE (
    times[1] AS date, times[2] AS updated_on, numbers[1] AS latitude, numbers[2] AS longitude
)
FROM (
    SELECT *,
        list_transform([trim(date, ' '), trim(updated_on, ' ')], lambda t: CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?')
                AND t >= '0001'
            THEN try_cast(t AS TIMESTAMP) END) AS times,
        list_transform([trim(latitude, ' '), trim(longitude, ' ')], lambda n: CASE
            WHEN regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(n AS DOUBLE))
            THEN try_cast(n AS DOUBLE) END) AS numbers
    FROM sent
)
