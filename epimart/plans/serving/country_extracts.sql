WITH slim AS (
    SELECT location, date, total_cases, new_cases, new_cases_smoothed, total_deaths, new_deaths,
        new_deaths_smoothed, total_tests, new_tests, positive_rate, tests_per_case,
        total_vaccinations, people_vaccinated, people_fully_vaccinated, new_vaccinations
    FROM combined_daily
)
SELECT 'all' AS extract_name, * FROM slim
UNION ALL
SELECT 'india', * REPLACE (NULL AS location) FROM slim WHERE slim.location = 'India'
UNION ALL
SELECT 'us', * REPLACE (NULL AS location) FROM slim WHERE slim.location = 'United States'
