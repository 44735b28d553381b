SELECT 'global_cases' AS table_name, count(*) AS row_count FROM global_cases
UNION ALL SELECT 'staged_lines', count(*) FROM staged_lines
UNION ALL SELECT 'case_series', count(*) FROM case_series
UNION ALL SELECT 'country_vaccinations', count(*) FROM country_vaccinations
UNION ALL SELECT 'us_vaccinations', count(*) FROM us_vaccinations
UNION ALL SELECT 'india_vaccinations', count(*) FROM india_vaccinations
UNION ALL SELECT 'combined_daily', count(*) FROM combined_daily
UNION ALL SELECT 'dose_records', count(*) FROM dose_records
UNION ALL SELECT 'state_codes', count(*) FROM state_codes
UNION ALL SELECT 'location_population', count(*) FROM location_population
UNION ALL SELECT 'country_lookup', count(*) FROM country_lookup
UNION ALL SELECT 'country_recodes', count(*) FROM country_recodes
