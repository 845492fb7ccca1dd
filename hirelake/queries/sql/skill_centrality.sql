WITH RECURSIVE shares AS (
    SELECT *, together / sum(together) OVER (PARTITION BY skill) AS share, count(DISTINCT skill) OVER () AS skills
    FROM skill_links
), scores AS (
    SELECT 0 AS iteration, skill, count(*) AS neighbours, 1 / max(skills) AS centrality FROM shares GROUP BY skill
    UNION ALL
    SELECT iteration + 1, neighbour, count(*), 0.15 / max(skills) + 0.85 * sum(centrality * share)
    FROM scores JOIN shares USING (skill)
    WHERE iteration < 20
    GROUP BY iteration, neighbour
)
SELECT skill, neighbours, centrality FROM scores WHERE iteration = 20
