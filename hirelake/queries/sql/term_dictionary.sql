WITH trimmed AS (
    SELECT list_kind, list_name, regexp_replace(term, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS entry
    FROM term_lists
)
SELECT list_kind, list_name, lower(entry) AS term, count(*) AS entries, contains(entry, ' ') AS is_phrase,
    list_kind = 'area' OR regexp_full_match(lower(entry), '[a-z0-9áéíóúç]+( [a-z0-9áéíóúç]+)*') AS reachable
FROM trimmed
WHERE length(entry) >= 2
GROUP BY ALL
