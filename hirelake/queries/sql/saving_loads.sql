-- The enabled boards' loads that kept a record.
SELECT load_summary.*, started_at
FROM load_summary JOIN feed_loads USING (load_id, source_name) JOIN feed_sources USING (source_name)
WHERE enabled AND kept > 0
