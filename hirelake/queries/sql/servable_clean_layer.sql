SELECT * FROM clean_postings WHERE posting_id IS NOT NULL AND title IS NOT NULL
