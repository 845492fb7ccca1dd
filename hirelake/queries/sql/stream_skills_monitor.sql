SELECT main_area, seniority, skill_kind, skill, count(*) AS total_postings FROM latest_raw_mentions GROUP BY ALL
