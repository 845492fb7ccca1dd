SELECT column_name,
    CASE WHEN column_name IN ('seniority', 'pub_month') THEN 'tinyint'
         WHEN column_name IN ('skills_tech', 'skills_soft') THEN 'array<string>'
         WHEN column_name = 'pub_year' THEN 'int'
         WHEN column_name = 'is_tech' THEN 'boolean'
         WHEN column_name = 'expires_on' THEN 'date'
         WHEN column_name = 'published_at' THEN 'timestamp'
         ELSE 'string' END AS data_type,
    count(*) FILTER (is_null) AS null_rows,
    100 * null_rows / count(*) AS null_pct
FROM (UNPIVOT (SELECT COLUMNS(*) IS NULL FROM posting_dimension) ON COLUMNS(*) INTO NAME column_name VALUE is_null)
GROUP BY column_name
