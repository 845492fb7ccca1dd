WITH fetches AS (
    SELECT DISTINCT source_name, posting_id, ingested_at, title, workplace_type,
        [title, description, workplace_type, application_deadline] AS content
    FROM raw_postings
    WHERE posting_id IS NOT NULL
), changes AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY source_name, posting_id ORDER BY ingested_at) AS changed
    FROM fetches
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY source_name, posting_id ORDER BY ingested_at)::INT AS version_no
    FROM changes
)
SELECT source_name, posting_id, version_no, min(ingested_at) AS valid_from,
    lead(min(ingested_at)) OVER (PARTITION BY source_name, posting_id ORDER BY version_no) AS valid_to,
    count(*) AS fetches, title, workplace_type
FROM numbered
GROUP BY source_name, posting_id, version_no, title, workplace_type
