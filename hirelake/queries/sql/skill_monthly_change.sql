WITH counts AS (
    SELECT date_trunc('month', published_on)::DATE AS month_start, skill, count(*) AS postings
    FROM posting_skills GROUP BY ALL
), months AS (
    SELECT date_trunc('month', published_on)::DATE AS month_start, count(*) AS month_postings
    FROM current_postings GROUP BY ALL
)
SELECT this.*, 100 * this.postings / month_postings AS share_pct,
    coalesce(previous.postings, 0) AS previous_postings,
    100 * (this.postings - previous.postings) / previous.postings AS growth_pct
FROM counts AS this
JOIN months USING (month_start)
LEFT JOIN counts AS previous
    ON previous.skill = this.skill AND previous.month_start + INTERVAL 1 MONTH = this.month_start
