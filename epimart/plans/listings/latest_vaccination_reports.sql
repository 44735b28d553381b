SELECT *
FROM country_vaccinations
WHERE location IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY location)
