SELECT *, coalesce(len(json_keys(document)) > 0, false) AS has_checkpoint, document ->> 'last_published' AS mark_text
FROM (SELECT *, CASE WHEN json_valid(checkpoint_json) THEN checkpoint_json END AS document FROM requested_loads)
