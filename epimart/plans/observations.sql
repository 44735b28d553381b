-- Each location's greatest counts on every date.
SELECT location, date,
    max(total_vaccinations) AS total_vaccinations,
    max(people_vaccinated) AS people_vaccinated,
    max(people_fully_vaccinated) AS people_fully_vaccinated
FROM country_vaccinations
WHERE location IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
