SELECT title, company, job_url, place, published_at, clean_description, posting.posting_id, work_mode,
    seniority, main_area, keywords
FROM current_postings AS posting
JOIN key_phrases ON key_phrases.posting_id IS NOT DISTINCT FROM posting.posting_id
WHERE pub_month = 12
    AND regexp_matches(lower(clean_description), 'python|sql|pipeline|etl|data engineering|data engineer')
    AND NOT regexp_matches(lower(coalesce(title, '')),
        'pl|estágio|intern|internship|sênior|pleno|senior|sr|lead|coordenador|estagiário|jovem aprendiz')
