WITH counts AS (
    SELECT *, count(*) AS mentions
    FROM (SELECT filter_id, unnest(skills_tech) AS skill FROM filtered_postings)
    WHERE skill <> ''
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY mentions DESC, skill)::INT AS skill_rank
FROM counts
QUALIFY skill_rank <= 15
