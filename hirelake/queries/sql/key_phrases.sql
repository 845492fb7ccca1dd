SELECT posting.posting_id, coalesce(string_agg(phrase, ', ' ORDER BY phrase_place), '') AS keywords
FROM current_postings AS posting
LEFT JOIN ranked_phrases ON ranked_phrases.posting_id IS NOT DISTINCT FROM posting.posting_id
GROUP BY ALL
