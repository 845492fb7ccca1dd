-- The matches of each list in each search text, title and description.
WITH marked AS (
    SELECT text_id, list_transform([search_text, title, description], lambda text: regexp_replace(
        lower(coalesce(text, '')), '([\pL\pM\p{Nd}_]+)', chr(1) || chr(2) || '\1' || chr(1) || chr(2), 'g')) AS texts,
        unnest((SELECT list(term_patterns) FROM term_patterns), recursive := true)
    FROM prepared_texts
)
SELECT text_id, list_kind, list_name,
    CASE WHEN list_kind <> 'area' THEN list_sort(list_distinct(list_transform(
        regexp_extract_all(texts[1], pattern), lambda found: translate(found, chr(1) || chr(2), '')))) END AS terms,
    CASE WHEN list_kind = 'area' THEN len(regexp_extract_all(texts[2], pattern))::INT END AS title_matches,
    CASE WHEN list_kind = 'area' THEN len(regexp_extract_all(texts[3], pattern))::INT END AS description_matches
FROM marked
