SELECT * FROM raw_postings WHERE source_name NOT IN (SELECT source_name FROM saving_loads WHERE load_mode = 'full')
UNION ALL BY NAME
SELECT * FROM ingested_rows
