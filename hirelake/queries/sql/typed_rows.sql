-- The rows of the raw layer (page_id is null) and of the streamed responses, with their typed fields.
SELECT * EXCLUDE (date_text, instant),
    career_page_name AS company, career_page_logo AS company_logo, career_page_url AS company_url,
    CASE workplace_type WHEN 'remote' THEN 'remoto' WHEN 'on-site' THEN 'presencial' WHEN 'hybrid' THEN 'híbrido'
        ELSE workplace_type END AS work_mode,
    city || ', ' || state_code AS place,
    instant AS published_at,
    coalesce(year(instant AT TIME ZONE 'UTC'), 2025)::INT AS pub_year,
    coalesce(month(instant AT TIME ZONE 'UTC'), 1)::TINYINT AS pub_month,
    CASE WHEN length(application_deadline) = 10
              AND try_cast(application_deadline AS DATE)::VARCHAR = application_deadline
         THEN try_cast(application_deadline AS DATE) END AS expires_on
FROM (SELECT * FROM raw_layer UNION ALL BY NAME SELECT * FROM stream_feed_ingest)
LEFT JOIN instants ON date_text = published_date
