SELECT load_id, page_offset, record_pos, posting_id, published_at, ingested_at, source_name, load_mode, load_date
FROM seen_records
WHERE is_kept
