SELECT nullif(posting_id, '') AS posting_id, nullif(title, '') AS title, nullif(company, '') AS company,
    seniority, work_mode, nullif(main_area, '') AS main_area, published_at,
    nullif(array_to_string(skills_tech, ', '), '') AS skills_tech
FROM explorer_rows
WHERE seniority IN ('Júnior', 'Pleno', 'Sênior') AND work_mode IN ('remoto', 'híbrido', 'presencial')
    AND (published_at AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2025-12-16' AND DATE '2026-01-15'
