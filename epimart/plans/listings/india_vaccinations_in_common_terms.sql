SELECT * RENAME (
    updated_on AS date,
    state AS location,
    total_doses_administered AS total_vaccinations,
    second_dose_administered AS people_fully_vaccinated,
    total_individuals_vaccinated AS people_vaccinated
)
FROM india_vaccinations
