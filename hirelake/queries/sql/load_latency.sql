WITH delays AS (
    SELECT load_date, (epoch_us(min(processed_at)) - epoch_us(ingested_at)) / 1e6 AS delay
    FROM clean_postings
    GROUP BY load_date, posting_id, ingested_at
)
SELECT load_date, count(*) AS versions, count(*) FILTER (delay < 120) AS within_target,
    list(delay ORDER BY delay)[ceil(count(*) / 2)::BIGINT] AS median_seconds,
    list(delay ORDER BY delay)[ceil(95 * count(*) / 100)::BIGINT] AS p95_seconds,
    max(delay) AS max_seconds
FROM delays
GROUP BY load_date
