SELECT * EXCLUDE (is_update)
FROM (SELECT *, false AS is_update FROM clean_postings UNION ALL SELECT *, true FROM clean_rebuild_job)
QUALIFY row_number() OVER (
    PARTITION BY source_name, posting_id ORDER BY ingested_at DESC, is_update DESC, processed_at DESC) = 1
