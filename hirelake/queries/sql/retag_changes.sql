WITH compared AS (
    SELECT posting_id,
        list_filter(tags.skills_tech, lambda skill: NOT list_contains(skills, skill)) AS added_skills,
        list_filter(skills, lambda skill: NOT list_contains(tags.skills_tech, skill)) AS removed_skills,
        posting.seniority AS old_seniority, tags.seniority AS new_seniority
    FROM current_postings AS posting
    JOIN text_tags AS tags ON text_id = md5(to_json([title, posting.clean_description]))
)
SELECT * FROM compared WHERE len(added_skills) + len(removed_skills) > 0 OR old_seniority <> new_seniority
