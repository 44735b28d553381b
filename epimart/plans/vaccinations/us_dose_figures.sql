WITH totals AS (
    SELECT location, date, max(total_vaccinations) AS total_vaccinations
    FROM us_vaccinations
    WHERE location IS NOT NULL AND date IS NOT NULL AND total_vaccinations IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM ($daily_dose_figures)
