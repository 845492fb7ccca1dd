SELECT *, row_number() OVER (ORDER BY total_postings DESC, skill, skill_kind)::INT AS skill_rank
FROM (SELECT skill_kind, skill, sum(total_postings)::BIGINT AS total_postings FROM skills_monitor GROUP BY ALL)
WHERE skill <> ''
QUALIFY skill_rank <= 15
