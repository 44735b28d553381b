SELECT province_state, coalesce(sum(COLUMNS('^d\d{8}')), 0)::BIGINT AS '\0'
FROM case_series
WHERE series_scope = 'us' AND metric = 'confirmed' AND province_state IS NOT NULL
GROUP BY province_state
