WITH singles AS (SELECT skill, count(*) AS postings FROM posting_skills GROUP BY ALL)
SELECT a.skill AS skill_a, b.skill AS skill_b, together, a.postings AS postings_a, b.postings AS postings_b,
    together * (SELECT count(*) FROM current_postings WHERE len(skills) > 0) / (a.postings * b.postings) AS lift
FROM skill_links JOIN singles AS a USING (skill) JOIN singles AS b ON b.skill = neighbour
WHERE a.skill < b.skill
