SELECT *, (published_at AT TIME ZONE 'UTC')::DATE AS published_on,
    list_sort(list_distinct(list_filter(coalesce(skills_tech, []), lambda skill: skill <> ''))) AS skills
FROM clean_layer
QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY ingested_at DESC, processed_at DESC) = 1
