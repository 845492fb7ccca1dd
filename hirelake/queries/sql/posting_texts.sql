SELECT posting_id, ingested_at, search_text, clean_description
FROM raw_postings AS raw JOIN prepared_texts ON text_id = md5(to_json([raw.title, raw.description]))
