SELECT * FROM {normalize_feed} WHERE updated_on >= {raw_cursor} OR {raw_cursor} IS NULL
