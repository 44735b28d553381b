WITH days AS (
    SELECT location, date,
        max(total_vaccinations) AS total_vaccinations,
        max(total_distributed) AS total_distributed,
        max(population) AS population
    FROM us_vaccinations
    LEFT JOIN state_codes ON country_region = 'US' AND province_state = location
    WHERE location IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    if(population > 0, total_vaccinations * 1e2 / population, NULL)
        AS total_vaccinations_per_hundred,
    if(population > 0, total_distributed * 1e2 / population, NULL) AS total_distributed_per_hundred,
    if(total_distributed > 0, total_vaccinations / total_distributed, NULL) AS share_doses_used
FROM days
