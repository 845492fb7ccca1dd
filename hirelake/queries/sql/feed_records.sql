SELECT page_id, record_pos, load_id, page_offset, fetched_at,
    CASE WHEN json_type(r, 'id') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN r ->> 'id' END AS posting_id,
    try_cast((r -> 'companyId')::VARCHAR AS BIGINT) AS company_id,
    CASE json_type(r, 'name') WHEN 'VARCHAR' THEN r ->> 'name' END AS title,
    CASE json_type(r, 'description') WHEN 'VARCHAR' THEN r ->> 'description' END AS description,
    try_cast((r -> 'careerPageId')::VARCHAR AS BIGINT) AS career_page_id,
    CASE json_type(r, 'careerPageName') WHEN 'VARCHAR' THEN r ->> 'careerPageName' END AS career_page_name,
    CASE json_type(r, 'careerPageLogo') WHEN 'VARCHAR' THEN r ->> 'careerPageLogo' END AS career_page_logo,
    CASE json_type(r, 'careerPageUrl') WHEN 'VARCHAR' THEN r ->> 'careerPageUrl' END AS career_page_url,
    CASE json_type(r, 'type') WHEN 'VARCHAR' THEN r ->> 'type' END AS posting_type,
    CASE json_type(r, 'publishedDate') WHEN 'VARCHAR' THEN r ->> 'publishedDate' END AS published_date,
    CASE json_type(r, 'applicationDeadline') WHEN 'VARCHAR' THEN r ->> 'applicationDeadline' END
        AS application_deadline,
    CASE json_type(r, 'isRemoteWork') WHEN 'BOOLEAN' THEN (r ->> 'isRemoteWork') = 'true' END AS is_remote_work,
    CASE json_type(r, 'city') WHEN 'VARCHAR' THEN r ->> 'city' END AS city,
    CASE json_type(r, 'state') WHEN 'VARCHAR' THEN r ->> 'state' END AS state_code,
    CASE json_type(r, 'country') WHEN 'VARCHAR' THEN r ->> 'country' END AS country,
    CASE json_type(r, 'jobUrl') WHEN 'VARCHAR' THEN r ->> 'jobUrl' END AS job_url,
    CASE WHEN json_type(r, 'badges') = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(r, '$.badges[*]'))
         THEN r ->> '$.badges[*]' END AS badges,
    CASE json_type(r, 'workplaceType') WHEN 'VARCHAR' THEN r ->> 'workplaceType' END AS workplace_type,
    CASE json_type(r, 'disabilities') WHEN 'BOOLEAN' THEN (r ->> 'disabilities') = 'true' END AS disabilities
FROM feed_elements
