-- One row per object of every page.
SELECT reply_id, pull_id, page_no, fetched_at,
    generate_subscripts(objects, 1)::INT AS record_no, unnest(objects) AS object
FROM {parsed_replies}
