-- The pages that a reader of each pull gets to; `outcome` is set on the last one.
WITH RECURSIVE attempts AS (
    SELECT * FROM {parsed_replies}
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_no ORDER BY reply_id) <= 5
), used AS (
    SELECT * FROM attempts AS a
    WHERE NOT EXISTS (
        SELECT 1 FROM attempts AS earlier
        WHERE (earlier.pull_id, earlier.page_no) = (a.pull_id, a.page_no)
            AND earlier.reply_id < a.reply_id AND earlier.http_status IS NOT NULL
    )
), decided AS (
    SELECT pull_id, page_no, max(reply_id) AS reply_id,
        count(*) - count(http_status) AS broken, coalesce(max(len(objects)), 0) AS n_records,
        CASE
            WHEN count(http_status) = 0 THEN if(count(*) = 5, 'exhausted', 'missing')
            WHEN max(http_status) <> 200 THEN 'refused'
            WHEN count(objects) = 0 THEN 'bad_body'
            WHEN max(len(objects)) = 0 THEN 'complete'
        END AS outcome
    FROM used GROUP BY pull_id, page_no
), reached (pull_id, page_no) AS (
    SELECT DISTINCT pull_id, 0 FROM feed_pages
    UNION ALL
    SELECT pull_id, page_no + 1 FROM reached JOIN decided USING (pull_id, page_no)
    WHERE outcome IS NULL
)
SELECT pull_id, page_no, reply_id, coalesce(broken, 0) AS broken,
    coalesce(n_records, 0) AS n_records, if(reply_id IS NULL, 'missing', outcome) AS outcome
FROM reached LEFT JOIN decided USING (pull_id, page_no)
