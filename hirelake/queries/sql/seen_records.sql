WITH walked AS (
    SELECT dated_records.*, source_name, load_mode, coalesce(published_at <= old_mark, false) AS is_stale,
        row_number() OVER (PARTITION BY load_id ORDER BY page_offset, record_pos) AS step
    FROM dated_records JOIN load_modes USING (load_id)
    WHERE page_id IN (SELECT page_id FROM feed_pages_read)
), tenth_in_a_row AS (
    SELECT load_id, step
    FROM walked
    WHERE published_at IS NOT NULL
    QUALIFY sum(is_stale::INT) OVER (PARTITION BY load_id ORDER BY step ROWS 9 PRECEDING) = 10
)
SELECT walked.*, step = stop AS stops, published_at IS NOT NULL AND NOT is_stale AS is_kept,
    fetched_at AS ingested_at, fetched_at::DATE AS load_date
FROM walked LEFT JOIN (SELECT load_id, min(step) AS stop FROM tenth_in_a_row GROUP BY ALL) USING (load_id)
WHERE stop IS NULL OR step <= stop
