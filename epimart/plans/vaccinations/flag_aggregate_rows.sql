SELECT location, date, total_vaccinations, iso_code,
    starts_with(iso_code, 'OWID_') AND iso_code <> 'OWID_ZZZ' AS is_aggregate
FROM country_vaccinations LEFT JOIN location_population USING (location)
