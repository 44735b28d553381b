SELECT 'smoke' AS table_name, 3::BIGINT AS row_count
UNION ALL SELECT 'global_cases', count(*) FROM global_cases
UNION ALL SELECT 'country_vaccinations', count(*) FROM country_vaccinations
UNION ALL SELECT 'us_vaccinations', count(*) FROM us_vaccinations
UNION ALL SELECT 'india_vaccinations', count(*) FROM india_vaccinations
