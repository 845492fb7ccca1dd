SELECT * EXCLUDE (records), (generate_subscripts(records, 1) - 1)::INT AS record_pos, unnest(records) AS r
FROM responses
