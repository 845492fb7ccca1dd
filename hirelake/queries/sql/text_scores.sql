SELECT text_id, list_name AS area, title_matches, description_matches, 3 * title_matches + description_matches AS score
FROM term_matches
WHERE title_matches + description_matches > 0
