WITH states(source_table, country, state_name) AS (
    SELECT 'global_cases', 'India', province_state FROM global_cases WHERE country_region = 'India'
    UNION ALL SELECT 'india_vaccinations', 'India', state FROM india_vaccinations
    UNION ALL SELECT 'us_vaccinations', 'US', location FROM us_vaccinations
), matched AS (
    SELECT *, (
        SELECT count(*) FROM state_codes
        WHERE country_region = country AND province_state = state_name
    ) AS matches
    FROM states
)
SELECT source_table, state_name, matches, count(*) AS row_count
FROM matched
WHERE matches <> 1
GROUP BY ALL
