-- One pattern per list. DuckDB's word boundary knows only ASCII, so terms and texts alike get the
-- two marks U+0001 U+0002 at every boundary, and a single term must begin and end inside such a pair.
WITH marked AS (
    SELECT list_kind, CASE WHEN list_kind IN ('level', 'area') THEN list_name END AS list_name, term, is_phrase,
        regexp_escape(trim(
            regexp_replace(term, '([\pL\pM\p{Nd}_]+)', chr(1) || chr(2) || '\1' || chr(1) || chr(2), 'g'),
            chr(1) || chr(2))) AS literal
    FROM term_dictionary
)
SELECT list_kind, list_name,
    string_agg(CASE WHEN is_phrase THEN '\x02?' || literal ELSE '\x02' || literal || '\x01' END, '|'
        ORDER BY is_phrase DESC, length(term) DESC) AS pattern
FROM marked
GROUP BY ALL
