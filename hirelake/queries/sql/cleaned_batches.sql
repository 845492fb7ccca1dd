SELECT posting_id, company_id, title, company, company_logo, company_url, clean_description, place, work_mode,
    seniority, main_area, skills_tech, skills_soft, total_skills, is_tech, areas, job_url, published_at,
    expires_on, disabilities, TIMESTAMP '2026-01-15 23:00:00' AS processed_at, source_name, pub_year, pub_month,
    ingested_at, load_date
FROM batch_rows
JOIN feed_sources USING (source_name)
JOIN text_tags ON text_id = md5(to_json([title, description]))
WHERE NOT fails AND processor = 'standard' AND coalesce(enabled, true)
