SELECT * FROM cleaned_batches WHERE load_date = DATE '2026-01-15'
