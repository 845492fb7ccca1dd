SELECT posting_id, title, company,
    CASE seniority WHEN 1 THEN 'Estágio' WHEN 2 THEN 'Júnior' WHEN 3 THEN 'Pleno' WHEN 4 THEN 'Sênior'
        WHEN 5 THEN 'Lead' ELSE 'Não identificado' END AS seniority,
    work_mode, main_area, published_at, skills_tech
FROM current_postings
