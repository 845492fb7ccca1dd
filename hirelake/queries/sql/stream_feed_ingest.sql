SELECT dated_records.* EXCLUDE (load_id, page_offset, fetched_at, published_at),
    fetched_at AS ingested_at, source_name, page_offset, fetched_at::DATE AS load_date
FROM dated_records LEFT JOIN feed_loads USING (load_id)
WHERE published_at IS NOT NULL
