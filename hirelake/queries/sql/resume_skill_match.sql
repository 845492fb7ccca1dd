WITH offered AS (
    SELECT resume_id, len(skills_tech) AS offered_skills, unnest(skills_tech) AS skill
    FROM resumes JOIN text_tags ON text_id = md5(to_json([headline, resume_text]))
), pairs AS (
    SELECT resume_id, posting_id, published_at, count(*)::INT AS shared_skills,
        count(*) / (max(offered_skills + len(skills)) - count(*)) AS similarity
    FROM offered JOIN posting_skills USING (skill)
    WHERE expires_on IS NULL OR expires_on >= DATE '2026-01-15'
    GROUP BY ALL
)
SELECT resume_id,
    row_number() OVER (
        PARTITION BY resume_id ORDER BY similarity DESC, published_at DESC NULLS LAST, posting_id NULLS LAST
    )::INT AS match_rank,
    posting_id, shared_skills, similarity
FROM pairs
QUALIFY match_rank <= 10
