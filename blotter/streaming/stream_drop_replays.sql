SELECT DISTINCT * EXCLUDE (change_id) FROM {normalize_feed}
