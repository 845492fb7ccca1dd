-- The kept records of the loads that no later full load replaces.
WITH lasting AS (
    SELECT load_id FROM saving_loads AS this
    WHERE NOT EXISTS (
        SELECT 1 FROM saving_loads AS later
        WHERE later.load_mode = 'full' AND later.source_name = this.source_name
            AND (later.started_at, later.load_id) > (this.started_at, this.load_id))
)
SELECT * EXCLUDE (page_id, record_pos, load_id, fetched_at, published_at, is_stale, step, stops, is_kept)
FROM seen_records JOIN lasting USING (load_id)
WHERE is_kept
