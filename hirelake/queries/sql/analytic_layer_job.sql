SELECT 'posting_dimension' AS table_name, pub_year, pub_month, NULL::DATE AS reference_date,
    count(*) AS stored_rows, count(*) AS counted
FROM posting_dimension GROUP BY pub_year, pub_month
UNION ALL
SELECT 'skills_monitor', NULL, NULL, reference_date, count(*), sum(total_postings)::BIGINT
FROM skills_monitor GROUP BY reference_date
UNION ALL
SELECT 'market_trends', pub_year, pub_month, NULL, count(*), sum(new_postings)::BIGINT
FROM market_trends GROUP BY pub_year, pub_month
