WITH RECURSIVE usage AS (
    SELECT DISTINCT company_id, career_page_id FROM raw_postings WHERE company_id IS NOT NULL
), reach AS (
    SELECT company_id, company_id AS other FROM usage
    UNION
    SELECT reach.company_id, sharer.company_id
    FROM reach JOIN usage ON usage.company_id = other JOIN usage AS sharer USING (career_page_id)
), members AS (
    SELECT company_id, min(other) AS group_id, count(*) AS group_companies FROM reach GROUP BY ALL
), volumes AS (
    SELECT group_id, count(DISTINCT posting_id) AS group_postings
    FROM members JOIN raw_postings USING (company_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN volumes USING (group_id)
