WITH cases AS (
    SELECT country_region, report_date, sum(confirmed)::BIGINT AS confirmed,
        if(country_region = 'US', 'United States', country_region) AS name
    FROM ($confirmed_by_place)
    WHERE country_region IS NOT NULL
    GROUP BY country_region, report_date
), coverage AS (
    SELECT * FROM ($observations) LEFT JOIN location_population USING (location)
    WHERE people_vaccinated IS NOT NULL
)
SELECT country_region, report_date, confirmed, date AS vaccination_date, people_vaccinated,
    if(population > 0, people_vaccinated * 1e2 / population, NULL) AS people_vaccinated_per_hundred
FROM cases ASOF LEFT JOIN coverage ON name = location AND report_date >= date
