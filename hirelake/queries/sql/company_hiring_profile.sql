SELECT company_id, count(*) AS postings,
    count(*) FILTER (is_tech) AS tech_postings,
    count(*) FILTER (lower(work_mode) LIKE '%remoto%') AS remote_postings,
    len(list_distinct(flatten(list(skills)))) AS distinct_skills,
    first(main_area ORDER BY in_area DESC, main_area) AS top_area,
    min(published_at) AS first_published,
    max(published_at) AS last_published
FROM (SELECT *, count(*) OVER (PARTITION BY company_id, main_area) AS in_area FROM current_postings)
GROUP BY company_id
