WITH first_usable AS (
    SELECT * EXCLUDE (records), len(records)::INT AS page_records
    FROM responses
    WHERE records IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_id, page_offset ORDER BY fetched_at, page_id) = 1
), wanted AS (
    SELECT load_id, unnest(range(0, page_cap * 100, 100)) AS page_offset FROM load_modes
), reached AS (
    SELECT *
    FROM wanted LEFT JOIN first_usable USING (load_id, page_offset)
    QUALIFY min(coalesce(page_records, 0)) OVER (PARTITION BY load_id ORDER BY page_offset) > 0
)
SELECT load_id, page_offset, page_id, page_records,
    (SELECT count(*) FROM responses AS failed
     WHERE failed.records IS NULL AND failed.load_id = reached.load_id AND failed.page_offset = reached.page_offset
         AND (failed.fetched_at, failed.page_id) < (reached.fetched_at, reached.page_id)) AS failed_attempts
FROM reached
