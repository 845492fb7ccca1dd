SELECT *, count(*) AS total_postings, DATE '2026-01-15' AS reference_date
FROM (
    SELECT main_area, seniority, 'tech' AS skill_kind, unnest(skills_tech) AS skill FROM clean_layer
    UNION ALL
    SELECT main_area, seniority, 'soft', unnest(skills_soft) FROM clean_layer)
WHERE skill IS NOT NULL
GROUP BY ALL
