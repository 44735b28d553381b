SELECT * EXCLUDE (line)
FROM ($country_vaccination_lines)
WHERE line.verdict = 'loaded' AND list_has_all(
    [
        'location', 'date', 'vaccine', 'source_url', 'total_vaccinations', 'people_vaccinated',
        'people_fully_vaccinated'
    ],
    [lower(name) FOR name IN line.header]
)
