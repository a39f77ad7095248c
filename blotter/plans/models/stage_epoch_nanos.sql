WITH incident_raw AS {converted_archive} SELECT * FROM {stage_incidents}
