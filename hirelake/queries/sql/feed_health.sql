SELECT source_name, count(page_id) AS responses,
    count(page_id) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status // 100 <> 2) AS http_errors,
    count(*) FILTER (http_status // 100 = 2 AND records IS NULL) AS broken_payloads,
    max(responses.fetched_at) FILTER (records IS NOT NULL) AS last_usable_at
FROM feed_loads LEFT JOIN feed_pages USING (load_id) LEFT JOIN responses USING (page_id)
GROUP BY source_name
