SELECT posting_id, title, clean_description, company, place, work_mode, seniority, main_area, is_tech,
    expires_on, published_at, pub_year, pub_month, job_url, skills_tech, skills_soft
FROM typed_rows JOIN text_tags ON text_id = md5(to_json([title, description]))
WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY ingested_at DESC, page_id DESC, record_pos DESC) = 1
