SELECT source_name, count(*) AS seen_rows, count(*) - count(published_at) AS undated_rows,
    max(published_at) AS last_published, max(ingested_at) AS last_ingested_at
FROM typed_raw
GROUP BY ALL
