SELECT * EXCLUDE (reply_id) FROM {page_records}
WHERE reply_id IN (
    SELECT min(reply_id) FROM feed_pages WHERE http_status = 200 GROUP BY pull_id, page_no, body
)
