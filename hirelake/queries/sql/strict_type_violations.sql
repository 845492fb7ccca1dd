SELECT posting_id, ingested_at, source_name, 'company_id' AS field_name, company_id::VARCHAR AS bad_value
FROM typed_raw WHERE company_id NOT BETWEEN -2147483648 AND 2147483647
UNION ALL
SELECT posting_id, ingested_at, source_name, 'application_deadline', application_deadline
FROM typed_raw WHERE application_deadline IS NOT NULL AND expires_on IS NULL
UNION ALL
SELECT posting_id, ingested_at, source_name, 'published_date', published_date
FROM typed_raw WHERE published_date IS NOT NULL AND published_at IS NULL
