WITH candidates AS (
    SELECT *, false AS staged FROM global_cases
    UNION ALL
    SELECT *, true FROM ($reload_global_cases)
)
SELECT report_date, country_region, province_state, admin2, last_update,
    confirmed, deaths, recovered, active,
    CASE
        WHEN bool_and(staged) OVER report THEN 'inserted' WHEN staged THEN 'updated' ELSE 'kept'
    END AS action
FROM candidates
WINDOW report AS (PARTITION BY report_date, country_region, province_state, admin2)
QUALIFY 1 = row_number() OVER (
    report ORDER BY last_update DESC NULLS LAST, staged DESC, confirmed DESC NULLS LAST,
        deaths DESC NULLS LAST, recovered DESC NULLS LAST, active DESC NULLS LAST
)
