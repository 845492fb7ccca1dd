WITH tagged AS (
    SELECT * FROM stream_latest_upsert JOIN text_tags ON text_id = md5(to_json([title, description]))
)
SELECT *, 'tech' AS skill_kind, unnest(skills_tech) AS skill FROM tagged
UNION ALL
SELECT *, 'soft', unnest(skills_soft) FROM tagged
