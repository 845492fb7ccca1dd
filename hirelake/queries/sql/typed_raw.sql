SELECT * FROM typed_rows WHERE page_id IS NULL
