SELECT *, count(*) OVER (PARTITION BY source_name, load_date, posting_id) AS merged_rows
FROM raw_postings
QUALIFY row_number() OVER (PARTITION BY source_name, load_date, posting_id ORDER BY ingested_at DESC) = 1
