SELECT filter_id, 'seniority_distribution' AS panel, seniority::VARCHAR AS label, postings AS amount,
    NULL::INT AS label_rank
FROM seniority_distribution
UNION ALL SELECT filter_id, 'work_mode_distribution', work_mode, postings, NULL FROM work_mode_distribution
UNION ALL SELECT filter_id, 'top_areas', main_area, postings, area_rank FROM top_areas
UNION ALL SELECT filter_id, 'top_tech_skills', skill, mentions, skill_rank FROM top_tech_skills
UNION ALL SELECT filter_id, 'daily_postings', published_on::VARCHAR, postings, NULL FROM daily_postings
UNION ALL SELECT filter_id, 'company_ranking', company, postings, company_rank FROM company_ranking
UNION ALL SELECT NULL, 'column_profile', column_name, null_rows, NULL FROM column_profile
