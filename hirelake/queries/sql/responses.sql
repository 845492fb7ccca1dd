-- Every response with its list of records, which is null if the response is unusable.
WITH bodies AS (
    SELECT *, CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(payload) THEN payload END AS body
    FROM feed_pages
)
SELECT page_id, load_id, page_offset, fetched_at,
    CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
         WHEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.data') THEN [] END AS records
FROM bodies
