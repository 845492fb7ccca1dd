SELECT * FROM serving_updates
UNION ALL BY NAME
SELECT * FROM served_postings ANTI JOIN serving_updates USING (posting_id)
