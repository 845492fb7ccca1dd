SELECT posting_id, title, clean_description, company, place, work_mode, seniority, main_area, is_tech,
    expires_on, published_at, pub_year, pub_month, job_url, skills_tech, skills_soft,
    last_fetch > ingested_at AS superseded
FROM (SELECT *, max(ingested_at) OVER (PARTITION BY posting_id) AS last_fetch FROM clean_postings)
WHERE processed_at <= TIMESTAMP '2026-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY ingested_at DESC, processed_at DESC) = 1
