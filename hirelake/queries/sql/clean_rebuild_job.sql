SELECT * FROM cleaned_batches
WHERE load_date BETWEEN DATE '2025-11-01' AND DATE '2026-01-15'
QUALIFY row_number() OVER (PARTITION BY source_name, posting_id ORDER BY ingested_at DESC) = 1
