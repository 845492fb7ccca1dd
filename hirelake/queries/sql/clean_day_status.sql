WITH boards_and_days AS (
    SELECT *, unnest((SELECT list(DISTINCT load_date) FROM raw_postings)) AS load_date FROM feed_sources
), outcomes AS (
    SELECT source_name, load_date, count(fails) AS postings,
        CASE WHEN NOT enabled THEN ['skipped', 'disabled in config']
             WHEN processor IS DISTINCT FROM 'standard' THEN ['error', 'import_error']
             WHEN count(fails) = 0 THEN ['no_data', 'no_bronze_data']
             WHEN bool_or(fails) THEN ['error', 'processing_error']
             ELSE ['sucesso', NULL] END AS outcome
    FROM boards_and_days LEFT JOIN batch_rows USING (source_name, load_date)
    GROUP BY source_name, load_date, enabled, processor
)
SELECT source_name, load_date, outcome[1] AS status, outcome[2] AS reason,
    CASE status WHEN 'sucesso' THEN postings ELSE 0 END AS processed_postings
FROM outcomes
