SELECT metric, country_region, coalesce(sum(COLUMNS('^d\d{8}')), 0)::BIGINT AS '\0'
FROM case_series
WHERE series_scope = 'global'
GROUP BY metric, country_region
