SELECT source_name, newest_seen AS last_published, kept AS total_postings, load_mode, started_at::DATE AS load_date
FROM saving_loads
QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY started_at DESC, load_id DESC) = 1
