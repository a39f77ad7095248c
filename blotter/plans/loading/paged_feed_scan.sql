WITH followed AS {followed_pages}
SELECT pull_id, page_no, record_no, object ->> 'id' AS id, object ->> 'case_number' AS case_number,
    object ->> 'updated_on' AS updated_on
FROM {page_objects}
WHERE reply_id IN (SELECT reply_id FROM followed)
    AND pull_id IN (SELECT pull_id FROM followed WHERE outcome = 'complete')
