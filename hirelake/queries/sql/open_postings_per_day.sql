SELECT open_on, main_area, count(*) AS open_postings, count(*) FILTER (published_on = open_on) AS opened,
    count(*) FILTER (expires_on = open_on) AS closing
FROM (SELECT *, DATE '2025-01-16' + unnest(range(365))::INT AS open_on FROM current_postings)
WHERE open_on BETWEEN published_on AND coalesce(expires_on, open_on)
GROUP BY ALL
