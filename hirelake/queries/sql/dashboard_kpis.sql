WITH grouped AS (
    SELECT *, true AS is_posting,
        CASE WHEN lower(work_mode) LIKE '%remoto%' THEN 'remote'
             WHEN lower(work_mode) LIKE '%híbrido%' OR lower(work_mode) LIKE '%hibrido%' THEN 'hybrid'
             WHEN lower(work_mode) LIKE '%presencial%' THEN 'onsite' END AS mode_group
    FROM filtered_postings
)
SELECT filter_id,
    count(is_posting) AS total_postings,
    count(*) FILTER (published_on = DATE '2026-01-15') AS today_postings,
    count(DISTINCT [company]) FILTER (is_posting) AS company_count,
    len(list_distinct(flatten(list(skills)))) AS tech_skills,
    len(list_distinct(list_filter(flatten(list(skills_soft)), lambda skill: skill <> ''))) AS soft_skills,
    coalesce(strftime(min(published_on), '%d/%m/%Y'), 'N/A') AS first_published,
    coalesce(strftime(max(published_on), '%d/%m/%Y'), 'N/A') AS last_published,
    count(*) FILTER (mode_group = 'remote') AS remote_postings,
    count(*) FILTER (mode_group = 'onsite') AS onsite_postings,
    count(*) FILTER (mode_group = 'hybrid') AS hybrid_postings,
    count(*) FILTER (disabilities) AS disability_postings,
    count(DISTINCT [main_area]) FILTER (is_posting) AS area_count,
    100 * remote_postings / greatest(total_postings, 1) AS remote_pct
FROM saved_filters LEFT JOIN grouped USING (filter_id)
GROUP BY filter_id
