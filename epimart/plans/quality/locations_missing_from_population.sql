SELECT location, count(*) AS row_count
FROM country_vaccinations ANTI JOIN location_population USING (location)
WHERE location IS NOT NULL
GROUP BY location
