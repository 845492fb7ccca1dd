WITH latest AS (
    SELECT * FROM typed_raw
    QUALIFY row_number() OVER (PARTITION BY source_name, load_date, posting_id ORDER BY ingested_at DESC) = 1
)
SELECT *, bool_or(application_deadline IS NOT NULL AND expires_on IS NULL)
    OVER (PARTITION BY source_name, load_date) AS fails
FROM latest
