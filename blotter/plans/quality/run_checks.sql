SELECT * EXCLUDE (table_rows) FROM {checked_tables}
