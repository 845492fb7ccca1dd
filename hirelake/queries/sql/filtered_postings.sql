WITH settings AS (
    SELECT *, list_distinct(list_transform(seniorities, lambda label:
        list_position(['Não identificado', 'Estágio', 'Júnior', 'Pleno', 'Sênior', 'Lead'], label) - 1)) AS levels
    FROM saved_filters
)
SELECT filter_id, current_postings.*
FROM settings JOIN current_postings
    ON (coalesce(area, '') IN ('', 'Todas') OR main_area = lower(area))
    AND (coalesce(len(levels), 0) = 0 OR list_contains(levels, seniority))
    AND (coalesce(len(work_modes), 0) = 0 OR list_contains(list_transform(work_modes, lambda m: lower(m)), work_mode))
    AND (coalesce(len(companies), 0) = 0 OR list_contains(companies, company))
    AND (date_from IS NULL OR date_to IS NULL OR published_on BETWEEN date_from AND date_to)
