WITH texts AS (
    SELECT posting_id, regexp_extract_all(lower(title || ' ' || clean_description), '[\pL\pM\p{Nd}_]+') AS words
    FROM served_postings
)
SELECT word, posting_id, count(*)::INT AS occurrences, min(place)::INT AS first_position
FROM (SELECT posting_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
WHERE word NOT IN (SELECT lower(word) FROM stop_words WHERE lang = 'pt')
GROUP BY ALL
