SELECT known_place AS place, count(*) AS postings, count(*) FILTER (is_tech) AS tech_postings,
    count(DISTINCT company_id) AS employers, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM (SELECT *, CASE WHEN regexp_matches(place, '[^, ]') THEN place END AS known_place FROM current_postings)
GROUP BY known_place
