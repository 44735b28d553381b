SELECT location, iso_code,
    list(
        struct_pack(date, total_vaccinations, people_vaccinated, people_fully_vaccinated)
        ORDER BY date
    ) AS observations
FROM ($observations) LEFT JOIN location_population USING (location)
GROUP BY location, iso_code
