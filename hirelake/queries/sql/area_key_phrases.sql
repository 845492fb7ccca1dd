SELECT *, row_number() OVER (PARTITION BY main_area ORDER BY postings DESC, phrase)::INT AS phrase_rank
FROM (SELECT main_area, phrase, count(DISTINCT [posting_id]) AS postings FROM ranked_phrases GROUP BY ALL)
WHERE phrase NOT IN (SELECT term FROM term_dictionary)
QUALIFY phrase_rank <= 20
