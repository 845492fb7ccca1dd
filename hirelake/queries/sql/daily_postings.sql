SELECT filter_id, published_on, count(*) AS postings
FROM filtered_postings
WHERE published_on IS NOT NULL
GROUP BY ALL
