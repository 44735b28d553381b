WITH reported AS (
    SELECT location, date,
        max(total_distributed) AS total_distributed,
        max(people_vaccinated) AS people_vaccinated,
        max(people_fully_vaccinated) AS people_fully_vaccinated
    FROM us_vaccinations
    WHERE location IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), every_day AS (
    SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM reported
    GROUP BY location
), states AS (
    SELECT province_state AS location, max(population) AS people
    FROM state_codes
    WHERE country_region = 'US' AND population > 0
    GROUP BY ALL
)
SELECT location, date,
    total_vaccinations,
    total_vaccinations * 1e2 / people AS total_vaccinations_per_hundred,
    daily_vaccinations_raw,
    daily_vaccinations,
    daily_vaccinations * 1e6 / people AS daily_vaccinations_per_million,
    people_vaccinated,
    people_vaccinated * 1e2 / people AS people_vaccinated_per_hundred,
    people_fully_vaccinated,
    people_fully_vaccinated * 1e2 / people AS people_fully_vaccinated_per_hundred,
    total_distributed,
    total_distributed * 1e2 / people AS total_distributed_per_hundred,
    if(total_distributed > 0, total_vaccinations / total_distributed, NULL) AS share_doses_used
FROM every_day
LEFT JOIN ($us_dose_figures) USING (location, date)
LEFT JOIN reported USING (location, date)
LEFT JOIN states USING (location)
