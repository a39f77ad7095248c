SELECT * EXCLUDE (batch_date) FROM {typed_changes}
