WITH RECURSIVE subsets AS (
    SELECT skills, [skill] AS bundle FROM posting_skills
    UNION ALL
    SELECT skills, list_append(bundle, skill)
    FROM (SELECT *, unnest(skills) AS skill FROM subsets WHERE len(bundle) < 4)
    WHERE skill > bundle[-1]
), counts AS (
    SELECT bundle, count(*) AS postings, (SELECT count(*) FROM current_postings WHERE len(skills) > 0) AS skilled
    FROM subsets
    WHERE len(bundle) > 1
    GROUP BY bundle
)
SELECT bundle, postings, postings / skilled AS support FROM counts WHERE postings >= 3 AND 100 * postings >= skilled
