SELECT 'country_vaccinations' AS source_table, * FROM country_vaccinations
UNION ALL BY NAME
SELECT 'us_vaccinations' AS source_table, * FROM us_vaccinations
UNION ALL BY NAME
SELECT 'india_vaccinations' AS source_table, * FROM ($india_vaccinations_in_common_terms)
