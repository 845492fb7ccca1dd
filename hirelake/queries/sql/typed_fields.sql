SELECT posting_id, ingested_at, company, company_logo, company_url, work_mode, place,
    published_at, pub_year, pub_month, expires_on
FROM typed_raw
