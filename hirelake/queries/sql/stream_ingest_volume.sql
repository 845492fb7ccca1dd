SELECT time_bucket(INTERVAL 30 MINUTE, ingested_at) AS window_start, load_mode, count(*) AS loaded_rows,
    count(*) - count(posting_id) AS without_id, count(*) - count(title || description) AS without_text
FROM raw_postings
GROUP BY ALL
