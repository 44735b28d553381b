SELECT * FROM us_vaccinations ORDER BY location NULLS FIRST, date NULLS FIRST
