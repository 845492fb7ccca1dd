SELECT * FROM clean_postings
UNION ALL BY NAME
SELECT * FROM clean_day_job
