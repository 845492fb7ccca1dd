WITH mentions AS (
    SELECT posting_id, main_area, 'tech' AS skill_kind, skill FROM posting_skills
    UNION
    SELECT posting_id, main_area, 'soft', unnest(skills_soft) FROM current_postings
)
SELECT main_area, skill_kind, skill, count(*) AS postings, area_postings,
    100 * count(*) / area_postings AS penetration_pct
FROM mentions JOIN (SELECT main_area, count(*) AS area_postings FROM current_postings GROUP BY ALL) USING (main_area)
WHERE skill <> ''
GROUP BY main_area, skill_kind, skill, area_postings
