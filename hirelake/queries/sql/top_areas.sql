SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY postings DESC, main_area)::INT AS area_rank
FROM (SELECT filter_id, main_area, count(*) AS postings FROM filtered_postings GROUP BY ALL)
QUALIFY area_rank <= 10
