SELECT *, floor(latitude * 500)::INT AS cell_row, floor(longitude * 500)::INT AS cell_col
FROM {incidents}
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
