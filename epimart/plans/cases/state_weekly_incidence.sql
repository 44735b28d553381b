WITH changes AS (
    SELECT *, confirmed - lag(confirmed) OVER (PARTITION BY place ORDER BY report_date) AS change
    FROM ($place_days)
), weeks AS (
    SELECT country_region, province_state, date_trunc('week', report_date)::DATE AS week_start,
        sum(change)::BIGINT AS new_cases
    FROM changes
    WHERE country_region IS NOT NULL AND province_state IS NOT NULL AND change IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(population > 0, new_cases * 1e5 / population, NULL) AS cases_per_100k
FROM weeks LEFT JOIN ($state_populations) USING (country_region, province_state)
