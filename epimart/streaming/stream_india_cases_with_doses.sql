WITH cases AS (
    SELECT province_state AS state, report_date AS date, sum(confirmed)::BIGINT AS confirmed
    FROM ($confirmed_by_place)
    WHERE country_region = 'India'
    GROUP BY ALL
), doses AS (
    SELECT state, updated_on AS date, max(total_doses_administered) AS total_doses_administered
    FROM india_vaccinations
    WHERE total_doses_administered IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM cases JOIN doses USING (state, date)
