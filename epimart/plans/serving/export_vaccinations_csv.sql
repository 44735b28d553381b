SELECT * REPLACE (
    nullif(location, '') AS location,
    nullif(vaccine, '') AS vaccine,
    nullif(source_url, '') AS source_url
)
FROM country_vaccinations
