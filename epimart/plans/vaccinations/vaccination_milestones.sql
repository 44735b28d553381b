WITH reports AS (
    SELECT *, unnest([1, 5, 10, 25, 50]) AS milestone
    FROM country_vaccinations JOIN location_population USING (location)
    WHERE date IS NOT NULL AND people_vaccinated IS NOT NULL AND population > 0
)
SELECT location, milestone,
    min(date) FILTER (people_vaccinated::HUGEINT * 100 >= population::HUGEINT * milestone)
        AS reached_on,
    (reached_on - min(date))::INTEGER AS days_taken
FROM reports
GROUP BY location, milestone
