WITH incident_raw AS {stream_latest_cases} SELECT * FROM {mart_by_type}
