WITH months AS (
    SELECT pub_year, pub_month, count(*) AS stored_rows, count(DISTINCT (posting_id, ingested_at)) AS versions
    FROM clean_postings GROUP BY ALL
), chosen AS (
    SELECT pub_year, pub_month, count(*) AS postings FROM current_postings GROUP BY ALL
)
SELECT months.*, coalesce(postings, 0) AS current_postings, stored_rows / postings AS inflation
FROM months LEFT JOIN chosen USING (pub_year, pub_month)
