WITH countries AS (
    SELECT * FROM location_population
    WHERE iso_code = 'OWID_ZZZ' OR NOT starts_with(iso_code, 'OWID_')
), reported AS (
    SELECT * FROM ($observations) JOIN countries USING (location)
), calendar AS (
    SELECT location, continent,
        unnest(generate_series(min(date), max(max(date)) OVER (), INTERVAL 1 DAY))::DATE AS date
    FROM reported
    GROUP BY location, continent
), carried AS (
    SELECT calendar.continent, date,
        last_value(total_vaccinations IGNORE NULLS) OVER days AS doses,
        last_value(people_vaccinated IGNORE NULLS) OVER days AS people,
        last_value(people_fully_vaccinated IGNORE NULLS) OVER days AS fully
    FROM calendar LEFT JOIN reported USING (location, date)
    WINDOW days AS (PARTITION BY location ORDER BY date)
), totals AS (
    SELECT if(grouping(continent) = 0, 'continent', 'world') AS level, continent, date,
        sum(doses)::BIGINT AS total_vaccinations,
        sum(people)::BIGINT AS people_vaccinated,
        sum(fully)::BIGINT AS people_fully_vaccinated
    FROM carried
    GROUP BY date, ROLLUP (continent)
), sized AS (
    SELECT *, (
        SELECT sum(population)::BIGINT FROM countries
        WHERE population > 0
            AND (level = 'world' OR countries.continent IS NOT DISTINCT FROM totals.continent)
    ) AS population
    FROM totals
)
SELECT *,
    total_vaccinations * 100 / population AS total_vaccinations_per_hundred,
    people_vaccinated * 100 / population AS people_vaccinated_per_hundred,
    people_fully_vaccinated * 100 / population AS people_fully_vaccinated_per_hundred
FROM sized
