-- A phrase ends at every stop word and at every character that is neither in a word nor white space.
WITH texts AS (
    SELECT posting_id, main_area,
        regexp_extract_all(lower(clean_description), '[\pL\pM\p{Nd}_]+|[^\pZ\t-\r\x85]') AS tokens
    FROM current_postings
), tokens AS (
    SELECT *, NOT regexp_matches(token, '[\pL\pM\p{Nd}_]') OR token IN (SELECT lower(word) FROM stop_words) AS breaks
    FROM (SELECT posting_id, main_area, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts)
), runs AS (
    SELECT *, sum(breaks::INT) OVER (PARTITION BY posting_id ORDER BY place) AS run FROM tokens QUALIFY NOT breaks
), scored_words AS (
    SELECT *, avg(run_length) OVER (PARTITION BY posting_id, token) AS word_score
    FROM (SELECT *, count(*) OVER (PARTITION BY posting_id, run) AS run_length FROM runs)
), phrases AS (
    SELECT posting_id, main_area, string_agg(token, ' ' ORDER BY place) AS phrase, round(sum(word_score), 9) AS score
    FROM scored_words
    GROUP BY posting_id, main_area, run
)
SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY score DESC, phrase DESC) AS phrase_place
FROM phrases
QUALIFY phrase_place <= 5
