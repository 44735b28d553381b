WITH latest AS (
    SELECT DISTINCT ON (location, vaccine) location, vaccine, date AS last_date, total_vaccinations
    FROM ($load_vaccinations_by_manufacturer)
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY date DESC, total_vaccinations DESC
), totalled AS (
    SELECT *, sum(total_vaccinations) OVER (PARTITION BY location) AS whole FROM latest
)
SELECT * EXCLUDE (whole), if(whole > 0, total_vaccinations / whole, NULL) AS share FROM totalled
