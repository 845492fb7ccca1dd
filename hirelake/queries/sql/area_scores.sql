SELECT posting_id, ingested_at, area, title_matches, description_matches, score
FROM raw_postings JOIN text_scores ON text_id = md5(to_json([title, description]))
