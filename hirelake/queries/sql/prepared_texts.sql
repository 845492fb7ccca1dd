-- Every different title and description of the inputs, cleaned.
WITH texts AS (
    SELECT title, description FROM raw_layer
    UNION SELECT title, description FROM feed_records
    UNION SELECT title, clean_description FROM clean_postings
    UNION SELECT headline, resume_text FROM resumes
)
SELECT md5(to_json([title, description])) AS text_id, title, description,
    regexp_replace(lower(coalesce(title || ' ' || description, '')), '[^a-z0-9áéíóúç]+', ' ', 'g') AS search_text,
    trim(regexp_replace(regexp_replace(coalesce(description, ''), '&[#\pL\pM\p{Nd}_]+;', ' ', 'g'),
        '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS clean_description
FROM texts
