SELECT series_scope, country_region, province_state, admin2,
    strptime(day, 'd%Y%m%d')::DATE AS date,
    sum(value) FILTER (metric = 'confirmed')::BIGINT AS confirmed,
    sum(value) FILTER (metric = 'deaths')::BIGINT AS deaths,
    sum(value) FILTER (metric = 'recovered')::BIGINT AS recovered
FROM case_series UNPIVOT INCLUDE NULLS (value FOR day IN (COLUMNS('^d\d{8}')))
GROUP BY ALL
