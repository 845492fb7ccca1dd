SELECT posting_id, ingested_at, skills_tech, skills_soft, total_skills, is_tech
FROM raw_postings JOIN text_tags ON text_id = md5(to_json([title, description]))
