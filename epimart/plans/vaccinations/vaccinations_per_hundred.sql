SELECT location, date, total_vaccinations, people_vaccinated, people_fully_vaccinated, population,
    if(population > 0, COLUMNS('.*_vaccinat.*') * 1e2 / population, NULL) AS '\0_per_hundred'
FROM country_vaccinations LEFT JOIN location_population USING (location)
