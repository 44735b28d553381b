SELECT country_region, report_date,
    row_number() OVER (
        PARTITION BY country_region, report_date ORDER BY sum(confirmed) DESC, province_state
    )::INTEGER AS position,
    province_state,
    sum(confirmed)::BIGINT AS confirmed
FROM ($confirmed_by_place)
WHERE country_region IS NOT NULL AND province_state IS NOT NULL
GROUP BY country_region, report_date, province_state
QUALIFY position <= 10
