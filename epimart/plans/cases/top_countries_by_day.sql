SELECT report_date,
    row_number() OVER (
        PARTITION BY report_date ORDER BY sum(confirmed) DESC, country_region
    )::INTEGER AS position,
    country_region,
    sum(confirmed)::BIGINT AS confirmed
FROM ($confirmed_by_place)
WHERE country_region IS NOT NULL
GROUP BY report_date, country_region
QUALIFY position <= 10
