SELECT filter_id, posting_id FROM filtered_postings
