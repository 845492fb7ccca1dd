SELECT filter_id, work_mode, count(*) AS postings,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY filter_id) AS share_pct
FROM filtered_postings
GROUP BY filter_id, work_mode
