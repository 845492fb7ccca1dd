-- Each character that is no word character gets U+0001 before and U+0002 behind it, so a term stands
-- alone exactly where it lies between a U+0002 and a U+0001.
WITH patterns AS (
    SELECT list_kind, string_agg('\x02' || regexp_escape(regexp_replace(
        nfc_normalize(term), '([^\pL\pM\p{Nd}_])', chr(1) || '\1' || chr(2), 'g')) || '\x01', '|'
        ORDER BY length(nfc_normalize(term)) DESC) AS pattern
    FROM term_dictionary
    GROUP BY ALL
), marked AS (
    SELECT posting_id, ingested_at, chr(2) || regexp_replace(
        regexp_replace(lower(nfc_normalize(concat(title, ' ', description))), '[\pZ\t-\r\x85]+', ' ', 'g'),
        '([^\pL\pM\p{Nd}_])', chr(1) || '\1' || chr(2), 'g') || chr(1) AS text,
        (SELECT pattern FROM patterns WHERE list_kind = 'tech') AS tech,
        (SELECT pattern FROM patterns WHERE list_kind = 'soft') AS soft
    FROM raw_postings
), found AS (
    SELECT *, list_transform([tech, soft], lambda pattern: list_sort(list_distinct(list_transform(
        coalesce(regexp_extract_all(text, pattern), []), lambda term: translate(term, chr(1) || chr(2), ''))))) AS skills
    FROM marked
)
SELECT posting_id, ingested_at, skills[1] AS skills_tech, skills[2] AS skills_soft FROM found
