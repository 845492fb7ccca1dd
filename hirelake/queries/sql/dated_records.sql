SELECT feed_records.*, instant AS published_at
FROM feed_records LEFT JOIN instants ON date_text = published_date
