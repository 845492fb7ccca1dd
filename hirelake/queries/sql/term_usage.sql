SELECT list_kind, term, count(skill) AS postings, count(DISTINCT company_id) AS employers, max(load_date) AS last_loaded
FROM (SELECT DISTINCT list_kind, term FROM term_dictionary WHERE list_kind IN ('tech', 'soft'))
LEFT JOIN latest_raw_mentions ON skill_kind = list_kind AND skill = term
GROUP BY ALL
