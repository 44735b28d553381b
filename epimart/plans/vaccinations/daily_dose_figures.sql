-- From each location's known "totals": every calendar day with its raw, spread and smoothed doses.
WITH spans AS (
    SELECT location, date AS last_day,
        coalesce(lag(date) OVER days + 1, date) AS first_day,
        (total_vaccinations - lag(total_vaccinations) OVER days) / (date - lag(date) OVER days)
            AS daily_doses
    FROM totals
    WINDOW days AS (PARTITION BY location ORDER BY date)
), calendar AS (
    SELECT location, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date,
        daily_doses
    FROM spans
)
SELECT location, date, total_vaccinations, daily_doses,
    total_vaccinations - lag(total_vaccinations) OVER days AS daily_vaccinations_raw,
    avg(daily_doses) OVER (days ROWS 6 PRECEDING) AS daily_vaccinations
FROM calendar LEFT JOIN totals USING (location, date)
WINDOW days AS (PARTITION BY location ORDER BY date)
