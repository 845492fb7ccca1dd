WITH members AS (
    SELECT fetched_at, r, unnest(list_distinct(json_keys(r))) AS json_key
    FROM feed_elements
    WHERE json_type(r) = 'OBJECT'
)
SELECT json_key,
    CASE json_type(r, '/' || replace(replace(json_key, '~', '~0'), '/', '~1'))
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_kind,
    count(*) AS occurrences,
    json_key IN ('id', 'companyId', 'name', 'description', 'careerPageId', 'careerPageName', 'careerPageLogo',
        'careerPageUrl', 'type', 'publishedDate', 'applicationDeadline', 'isRemoteWork', 'city', 'state',
        'country', 'jobUrl', 'badges', 'workplaceType', 'disabilities') AS declared,
    min(fetched_at) AS first_seen
FROM members
GROUP BY ALL
