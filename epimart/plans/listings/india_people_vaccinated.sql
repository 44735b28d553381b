SELECT state, updated_on,
    coalesce(total_individuals_vaccinated, first_dose_administered) AS people_vaccinated
FROM india_vaccinations
