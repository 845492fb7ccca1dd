SELECT load_id, source_name,
    CASE WHEN requested_mode = 'full' OR NOT has_checkpoint THEN 'full' ELSE 'incremental' END AS load_mode,
    CASE load_mode WHEN 'incremental' THEN instant END AS old_mark,
    CASE load_mode WHEN 'full' THEN 99 ELSE 50 END AS page_cap
FROM load_documents LEFT JOIN instants ON date_text = mark_text
