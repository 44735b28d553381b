WITH days AS (
    SELECT location, date,
        max(total_vaccinations) AS doses, min(total_vaccinations) AS fewest_doses,
        max(people_vaccinated) AS people, max(people_fully_vaccinated) AS fully
    FROM country_vaccinations
    WHERE location IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), excesses AS (
    SELECT location, date,
        people - doses AS people_over_doses,
        fully - people AS fully_over_people,
        if(population > 0, people - population, NULL) AS people_over_population,
        (
            SELECT arg_max(doses, date) FROM days
            WHERE location = today.location AND date < today.date
        ) - doses AS total_fell,
        doses - fewest_doses AS conflicting_totals
    FROM days AS today LEFT JOIN location_population USING (location)
)
SELECT location, date, rule_name, excess
FROM excesses UNPIVOT (excess FOR rule_name IN (COLUMNS(* EXCLUDE (location, date))))
WHERE excess > 0
