SELECT *, unnest(skills) AS skill FROM current_postings
