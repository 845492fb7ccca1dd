-- Everything that cleaning derives from a title and a description.
WITH found AS (
    SELECT text_id,
        any_value(terms) FILTER (list_kind = 'tech') AS tech,
        any_value(terms) FILTER (list_kind = 'soft') AS soft,
        max(list_position(['estagio', 'junior', 'pleno', 'senior', 'lead'], list_name))
            FILTER (list_kind = 'level' AND len(terms) > 0) AS level
    FROM term_matches
    GROUP BY ALL
), area_order AS (
    SELECT list_name AS area, min(term_id) AS place FROM term_lists WHERE list_kind = 'area' GROUP BY ALL
), scored AS (
    SELECT text_id, max(score) AS best, first(area ORDER BY score DESC, place) AS winner,
        list(area ORDER BY area) AS touched
    FROM text_scores JOIN area_order USING (area)
    GROUP BY ALL
)
SELECT text_id, clean_description,
    coalesce(tech, []) AS skills_tech,
    coalesce(soft, []) AS skills_soft,
    (len(skills_tech) + len(skills_soft))::INT AS total_skills,
    len(skills_tech) > 2 AS is_tech,
    coalesce(level, 0)::TINYINT AS seniority,
    CASE WHEN winner IN ('design', 'produto', 'qa', 'seguranca') OR (best > 0 AND len(skills_tech) > 0)
         THEN winner ELSE 'geral' END AS main_area,
    coalesce(best, 0) AS top_score,
    coalesce(touched, ['geral']) AS areas
FROM prepared_texts LEFT JOIN found USING (text_id) LEFT JOIN scored USING (text_id)
