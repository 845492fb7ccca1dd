SELECT * FROM raw_postings
