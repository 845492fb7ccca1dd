SELECT posting_id, raw_ingested_at, clean_ingested_at, title IS NOT NULL AS served,
    CASE WHEN raw_ingested_at IS NOT NULL AND clean_ingested_at IS NULL THEN 'not_cleaned'
         WHEN raw_ingested_at > clean_ingested_at THEN 'clean_outdated'
         WHEN clean_ingested_at IS NOT NULL AND NOT served THEN 'not_served'
         WHEN clean_ingested_at IS NULL THEN 'served_only'
         ELSE 'present' END AS finding
FROM (SELECT posting_id, max(ingested_at) AS raw_ingested_at FROM raw_postings GROUP BY ALL)
FULL JOIN (SELECT posting_id, max(ingested_at) AS clean_ingested_at FROM clean_postings GROUP BY ALL) USING (posting_id)
FULL JOIN served_postings USING (posting_id)
WHERE posting_id IS NOT NULL
