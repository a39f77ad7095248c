-- Every row of `placed` with each of its type within 200 metres on its day or the seven before.
SELECT a.row_no, b.row_no AS other, days_earlier
FROM (SELECT *, unnest(range(8))::INT AS days_earlier FROM placed) AS a
JOIN placed AS b ON b.crime_type = a.crime_type AND b.crime_date = a.crime_date - days_earlier
WHERE 2 * 6371000 * asin(least(1, sqrt(
    sin(radians(a.latitude - b.latitude) / 2) ^ 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(a.longitude - b.longitude) / 2) ^ 2
))) <= 200
