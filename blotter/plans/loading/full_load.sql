SELECT * EXCLUDE (reply_id, pull_id, page_no, record_no) FROM {page_records}
