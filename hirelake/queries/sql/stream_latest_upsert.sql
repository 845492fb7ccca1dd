SELECT * FROM raw_postings
QUALIFY row_number() OVER (PARTITION BY source_name, posting_id ORDER BY ingested_at DESC) = 1
