SELECT page_id, record_pos, load_id, posting_id, published_date,
    CASE WHEN coalesce(published_date, '') = '' THEN 'missing' ELSE 'unparseable' END AS reason
FROM dated_records
WHERE published_at IS NULL
