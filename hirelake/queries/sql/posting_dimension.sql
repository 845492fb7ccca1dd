SELECT posting_id, title, clean_description, company, place, work_mode, seniority, main_area, is_tech,
    expires_on, published_at, pub_year, pub_month, job_url, skills_tech, skills_soft
FROM current_postings
