SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY postings DESC, company NULLS FIRST)::INT AS company_rank
FROM (SELECT filter_id, company, count(*) AS postings FROM filtered_postings GROUP BY ALL)
QUALIFY company_rank <= 50
