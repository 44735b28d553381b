SELECT * FROM country_vaccinations
