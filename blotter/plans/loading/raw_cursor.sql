SELECT date_trunc('second', max(updated_on)) FROM incident_raw
