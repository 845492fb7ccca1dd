SELECT DISTINCT source_name, posting_id, published_date, load_date FROM raw_postings
