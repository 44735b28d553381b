SELECT * FROM us_vaccinations
UNION ALL
SELECT location, date, total_vaccinations, total_distributed, people_vaccinated,
    people_fully_vaccinated
FROM ($us_vaccination_lines)
WHERE line.verdict = 'loaded'
