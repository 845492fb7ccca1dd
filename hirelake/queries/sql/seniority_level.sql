SELECT posting_id, ingested_at, seniority
FROM raw_postings JOIN text_tags ON text_id = md5(to_json([title, description]))
