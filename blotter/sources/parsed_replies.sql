-- Every reply with its `objects`, which are null unless the reply is a page.
SELECT * EXCLUDE (elements),
    CASE WHEN len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
        THEN elements END AS objects
FROM (
    SELECT *,
        CASE WHEN http_status = 200 AND json_valid(body)
            THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
        END AS elements
    FROM feed_pages
)
