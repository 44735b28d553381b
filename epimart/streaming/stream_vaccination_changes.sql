SELECT location, date, total_vaccinations,
    lag(date) OVER days AS previous_date,
    total_vaccinations - lag(total_vaccinations) OVER days AS new_doses
FROM ($observations)
WHERE total_vaccinations IS NOT NULL
WINDOW days AS (PARTITION BY location ORDER BY date)
