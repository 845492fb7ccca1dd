WITH compared AS (
    SELECT posting_id, list_filter(json_keys(to_json(fresh)), lambda name:
        (to_json(fresh) ->> name) IS DISTINCT FROM (to_json(served) ->> name)) AS changed_columns
    FROM serving_updates AS fresh JOIN served_postings AS served USING (posting_id)
)
SELECT posting_id, 'update' AS action, changed_columns FROM compared WHERE len(changed_columns) > 0
UNION ALL
SELECT posting_id, 'insert', NULL FROM serving_updates ANTI JOIN served_postings USING (posting_id)
UNION ALL
SELECT posting_id, 'set_aside', NULL FROM current_postings WHERE posting_id IS NULL OR title IS NULL
