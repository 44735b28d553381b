SELECT location, date,
    if(people_vaccinated > 0, people_fully_vaccinated / people_vaccinated, NULL) AS completion_share
FROM us_vaccinations
