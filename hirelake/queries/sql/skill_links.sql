SELECT skill, neighbour, count(*) AS together
FROM (SELECT skill, unnest(skills) AS neighbour FROM posting_skills)
WHERE skill <> neighbour
GROUP BY ALL
