WITH cases AS (
    SELECT country_region, province_state, sum(confirmed)::BIGINT AS confirmed
    FROM ($current_reports)
    GROUP BY ALL
), totals(country_region, province_state, doses_date, total_doses) AS (
    SELECT 'India', state, updated_on, total_doses_administered FROM india_vaccinations
    UNION ALL
    SELECT 'US', location, date, total_vaccinations FROM us_vaccinations
), doses AS (
    SELECT DISTINCT ON (country_region, province_state) *
    FROM totals
    WHERE doses_date IS NOT NULL AND total_doses IS NOT NULL
    ORDER BY doses_date DESC, total_doses DESC
)
SELECT *,
    if(population > 0, confirmed * 1e5 / population, NULL) AS confirmed_per_100k,
    if(population > 0, total_doses * 1e2 / population, NULL) AS doses_per_hundred
FROM ($state_populations)
LEFT JOIN cases USING (country_region, province_state)
LEFT JOIN doses USING (country_region, province_state)
WHERE country_region IN ('India', 'US')
