SELECT posting_id, ingested_at,
    trim(regexp_replace(regexp_replace(regexp_replace(coalesce(description, ''),
        '</?[A-Za-z][^<>]*>', ' ', 'g'), '&[#\pL\pM\p{Nd}_]+;', ' ', 'g'), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ')
        AS plain_description,
    len(regexp_extract_all(coalesce(description, ''), '</?[A-Za-z][^<>]*>'))::INT AS tags_removed
FROM raw_postings
