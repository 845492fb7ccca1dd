SELECT pub_year, pub_month, main_area, seniority, work_mode, count(*) AS new_postings,
    count(DISTINCT [company]) AS hiring_companies
FROM clean_postings
GROUP BY ALL
