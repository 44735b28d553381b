WITH changes AS (
    SELECT province_state, day,
        max(confirmed) - lag(max(confirmed)) OVER days AS cases,
        max(total_test_results) - lag(max(total_test_results)) OVER days AS tests
    FROM (SELECT *, last_update::DATE AS day FROM ($reload_us_cases))
    WHERE province_state IS NOT NULL AND day IS NOT NULL
        AND confirmed IS NOT NULL AND total_test_results IS NOT NULL
    GROUP BY province_state, day
    WINDOW days AS (PARTITION BY province_state ORDER BY day)
)
SELECT province_state, date_trunc('week', day)::DATE AS week_start,
    sum(cases)::BIGINT AS new_cases,
    sum(tests)::BIGINT AS new_tests,
    if(new_tests > 0, new_cases / new_tests, NULL) AS positivity
FROM changes
WHERE cases IS NOT NULL
GROUP BY province_state, week_start
