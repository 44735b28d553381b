SELECT if(grouping(continent) = 0, 'continent', 'world') AS level, continent, date,
    count(*) AS countries_reporting,
    sum(total_vaccinations)::BIGINT AS total_vaccinations,
    sum(people_vaccinated)::BIGINT AS people_vaccinated,
    sum(people_fully_vaccinated)::BIGINT AS people_fully_vaccinated
FROM ($observations) JOIN location_population USING (location)
WHERE iso_code = 'OWID_ZZZ' OR NOT starts_with(iso_code, 'OWID_')
GROUP BY date, ROLLUP (continent)
