-- Runs each board's loads one after another, given the pages that each could read as a full load.
-- A load's valid records are spelled as letters, s for stale and k for kept, up to the first ten s.
WITH RECURSIVE feeds AS (
    SELECT load_id, list(published_at ORDER BY page_offset, record_pos) AS all_times,
        list(published_at ORDER BY page_offset, record_pos) FILTER (page_offset < 5000) AS first_times
    FROM dated_records
    WHERE published_at IS NOT NULL AND page_id IN (SELECT page_id FROM feed_pages_read)
    GROUP BY load_id
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY started_at, load_id) AS turn
    FROM feed_loads JOIN feed_sources USING (source_name) LEFT JOIN feeds USING (load_id)
    WHERE enabled
), chain AS (
    SELECT 0::BIGINT AS turn, load_id, source_name, NULL::VARCHAR AS load_mode, NULL::TIMESTAMPTZ AS old_mark,
        0::BIGINT AS kept, has_checkpoint, instant AS mark
    FROM turns JOIN load_documents USING (load_id, source_name) LEFT JOIN instants ON date_text = mark_text
    WHERE turns.turn = 1
    UNION ALL
    SELECT turn, load_id, source_name, CASE WHEN is_full THEN 'full' ELSE 'incremental' END, found_mark,
        length(replace(seen, 's', '')), has_checkpoint OR contains(seen, 'k'),
        CASE WHEN contains(seen, 'k') THEN list_max(times[:length(seen)]) ELSE mark END
    FROM (
        SELECT turns.*, has_checkpoint, mark,
            requested_mode = 'full' OR NOT has_checkpoint AS is_full,
            CASE WHEN NOT is_full THEN mark END AS found_mark,
            CASE WHEN is_full THEN all_times ELSE first_times END AS times,
            split_part(coalesce(array_to_string(
                list_transform(times, lambda time: CASE WHEN time <= found_mark THEN 's' ELSE 'k' END), ''), ''),
                repeat('s', 10), 1) AS seen
        FROM chain JOIN turns ON turns.source_name = chain.source_name AND turns.turn = chain.turn + 1)
)
SELECT load_id, source_name, load_mode, old_mark, kept, CASE WHEN kept > 0 THEN mark END AS saved_mark
FROM chain
WHERE turn > 0
