SELECT source_name, posting_id, count(*) AS sightings, min(fetched_at) AS first_seen,
    max(published_at) AS newest_published
FROM dated_records
JOIN feed_loads USING (load_id)
ANTI JOIN kept_records USING (source_name, posting_id)
ANTI JOIN raw_postings USING (source_name, posting_id)
WHERE published_at IS NOT NULL AND posting_id IS NOT NULL
GROUP BY ALL
