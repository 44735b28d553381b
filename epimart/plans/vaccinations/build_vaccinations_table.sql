WITH locations AS (
    SELECT location, iso_code, if(population > 0, population, NULL) AS people
    FROM location_population
)
SELECT location, iso_code, date,
    days.total_vaccinations,
    days.total_vaccinations * 1e2 / people AS total_vaccinations_per_hundred,
    daily_vaccinations_raw,
    daily_vaccinations,
    daily_vaccinations * 1e6 / people AS daily_vaccinations_per_million,
    people_vaccinated,
    people_vaccinated * 1e2 / people AS people_vaccinated_per_hundred,
    people_fully_vaccinated,
    people_fully_vaccinated * 1e2 / people AS people_fully_vaccinated_per_hundred
FROM ($country_dose_figures) AS days
LEFT JOIN ($observations) USING (location, date)
LEFT JOIN locations USING (location)
