WITH last_points AS (
    SELECT DISTINCT ON (location) location, date, source_url
    FROM country_vaccinations
    WHERE location IS NOT NULL AND date IS NOT NULL
    ORDER BY date DESC, source_url DESC NULLS LAST
), products AS (
    SELECT location, string_agg(DISTINCT vaccine, ', ' ORDER BY vaccine) AS names
    FROM ($listed_vaccines)
    GROUP BY location
)
SELECT location, iso_code, coalesce(names, '') AS vaccines,
    date AS last_observation_date, source_url AS source_website
FROM last_points LEFT JOIN products USING (location) LEFT JOIN location_population USING (location)
