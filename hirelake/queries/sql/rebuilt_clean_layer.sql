SELECT * FROM clean_postings WHERE source_name NOT IN (SELECT source_name FROM clean_rebuild_job)
UNION ALL BY NAME
SELECT * FROM clean_rebuild_job
