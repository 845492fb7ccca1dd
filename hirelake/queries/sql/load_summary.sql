SELECT load_id, load_modes.source_name, load_modes.load_mode,
    count(*) FILTER (is_kept) AS kept,
    count(*) FILTER (is_stale) AS stale,
    count(step) FILTER (published_at IS NULL) AS rejected,
    max(page_offset) FILTER (stops) AS stop_offset,
    max(record_pos) FILTER (stops) AS stop_pos,
    max(published_at) AS newest_seen
FROM load_modes LEFT JOIN seen_records USING (load_id)
GROUP BY ALL
