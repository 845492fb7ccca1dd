SELECT posting_id, title, clean_description, company, place, work_mode, seniority::VARCHAR AS seniority, main_area,
    CASE WHEN skills_tech IS NOT NULL THEN coalesce(array_to_string(skills_tech, ', '), '') END AS skills_tech,
    CASE WHEN skills_soft IS NOT NULL THEN coalesce(array_to_string(skills_soft, ', '), '') END AS skills_soft,
    is_tech, published_at, expires_on, job_url
FROM current_postings
WHERE posting_id IS NOT NULL AND title IS NOT NULL
